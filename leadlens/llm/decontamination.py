"""Find benchmark questions in documents, also when numbers, names or units changed.

Words become templates: numbers, capitalised names and units turn into typed
placeholders.  Windows of template words are looked up in a hash table of the
benchmark's windows, which comes in blocks of bounded size.  Matches that follow each
other in both the item and the document add up, so inserted, lost or changed words only
cost the windows around them.  Names must map one to one over all of them; numbers and
units may take any value in each slot.  A window in which ordinary words are the minority
says little once its values are gone, so it only matches with the same values: rows of
numbers or names don't match each other.

Null and empty texts match nothing.  Items shorter than a window are matched whole.
"""

from __future__ import annotations

import re
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW = 8
LEAST_WORDS = 13  # covered words of an item, or the whole item if it is shorter
ITEMS_PER_BLOCK = 20_000
CACHED_WORDS = 400_000  # memory bound of a worker's cache; results don't depend on it
UNITS = frozenset(
    """mm cm m km millimetre millimetres centimetre centimetres metre metres meter meters kilometre kilometres kilometer
    kilometers inch inches ft foot feet yard yards mile miles mph kmh km/h m/s mg g kg gram grams kilogram kilograms ton tons
    tonne tonnes oz ounce ounces lb lbs pound pounds ml cl l litre litres liter liters pint pints gallon gallons ms s sec second
    seconds min minute minutes h hr hrs hour hours day days week weeks month months year years decade decades % percent usd eur
    gbp inr $ € £ ₹ cent cents dollar dollars euro euros rupee rupees degree degrees celsius fahrenheit w kw kwh watt watts volt
    volts joule joules""".split()
)
HITS = "doc_id long, item_id long, covered_words int, item_words int"
_EDGES = re.compile(r"^\W+|\W+$")


def template(word: str) -> tuple[str, str | None]:
    """The word's template and, for a placeholder, the value in the slot."""
    core = _EDGES.sub("", word) or word
    if core[0].isdigit():
        return "<number>", core
    if core.lower() in UNITS:
        return "<unit>", core.lower()
    if core[0].isupper() and core[1:].islower():
        return "<name>", core
    return core.lower(), None


def window_key(words: list[tuple[str, str | None]]) -> tuple:
    """What a window is looked up by: its templates, or its values if those prevail."""
    ordinary = sum(value is None and any(map(str.isalpha, name)) for name, value in words)
    return tuple(words) if 2 * ordinary < len(words) else tuple(name for name, _ in words)


def _consistent(pairs: set) -> bool:
    return len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs})


def covered_words(hits: list[tuple[int, int, int, frozenset]], whole: int) -> int:
    """Most words of an item that matches in the order of the document cover.

    A hit is a window's place in the document, its place in the item, its size and its
    pairs of names.  No word of either side counts twice.
    """
    runs, latest = [], {}
    for i, at, size, names in hits:  # join overlapping windows of one alignment
        run = latest.get(i - at)
        if run and i <= run[1] and _consistent(run[3] | names):
            run[1], run[2], run[3] = i + size, at + size, run[3] | names
        else:
            latest[i - at] = run = [i, i + size, at + size, names]
            runs.append(run)
    best, ends = 0, {}  # by end in the item and names: words covered and end in the document
    for start, stop, end, names in sorted(runs, key=lambda r: r[:3]):
        options = {(end, names): (stop - start, -stop)}
        for (before, known), (n, last) in ends.items():
            more = min(stop - start, end - before, stop + last)
            if more > 0 and _consistent(known | names):
                key = end, known | names
                options[key] = max(options.get(key, (0, 0)), (n + more, -stop))
        for key, value in options.items():
            ends[key] = max(ends.get(key, value), value)
            best = max(best, value[0])
        if best >= whole:
            break
    return best


def _scan(block):
    def run(batches):
        items = {i: [template(w) for w in text.split()] for i, text in block.value}
        table, heads = defaultdict(list), set()  # a window can only start where its first two words do
        for item, words in items.items():
            size = min(WINDOW, len(words))
            for at in range(len(words) - size + 1):
                table[window_key(words[at : at + size])].append((item, at))
                heads.add(tuple(t for t, _ in words[at : at + min(size, 2)]))
        sizes = sorted({len(k) for k in table})
        known: dict[str, tuple[str, str | None]] = {}
        for batch in batches:
            out = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                raw = (text or "").split()
                if len(known) > CACHED_WORDS:
                    known.clear()
                for w in set(raw).difference(known):
                    known[w] = template(w)
                words = [known[w] for w in raw]
                names = [t for t, _ in words]
                hits = defaultdict(list)
                starts = [i for i, pair in enumerate(zip(names, names[1:] + [None])) if pair in heads or sizes[:1] == [1]]
                for i in starts:
                    for size in sizes:
                        for item, at in table.get(window_key(words[i : i + size]), ()):
                            pairs = frozenset((items[item][at + k][1], words[i + k][1]) for k in range(size) if names[i + k] == "<name>")
                            if _consistent(pairs):
                                hits[item].append((i, at, size, pairs))
                covered = {item: covered_words(found, len(items[item])) for item, found in hits.items()}
                out += [(doc, i, n, len(items[i])) for i, n in covered.items() if n >= min(LEAST_WORDS, len(items[i]))]
            names = [c.split()[0] for c in HITS.split(", ")]
            columns = zip(*out, strict=True) if out else [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.int32()), strict=True)], names)

    return run


def contaminated(spark: SparkSession, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item found in it."""
    items = benchmark.select(F.col("item_id").cast("long"), "text").where(F.length(F.trim("text")) > 0)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    blocks = max(1, -(-2 * items.count() // ITEMS_PER_BLOCK))
    found = None
    for i in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == i).collect()
        part = docs.mapInArrow(_scan(spark.sparkContext.broadcast([tuple(r) for r in rows])), HITS)
        found = part if found is None else found.unionAll(part)
    return found
