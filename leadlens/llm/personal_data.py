"""Find personal data with patterns and weakly supervised extra spans.

Four patterns give the base spans, which always stay in the result.  Looser candidates
are local phone numbers, spelled-out mail addresses, people's names, postal addresses and
international account numbers.  Three labelers vote on base spans and candidates alike:
form (checksums, grouping, titles), gazetteer (known endings, prefixes, given names,
street words) and context (a cue word just before).  For each kind,
expectation-maximisation over the counts of all vote patterns estimates how reliable each
labeler is; a logistic classifier fitted to the resulting chances decides which candidates
become spans.  Offsets are code points, end exclusive.

Null and empty texts have no spans.  Repeated rows are scanned like any other.
"""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.session import checkpoint_root

KINDS = ("email", "ip", "card", "phone")
FURTHER_KINDS = ("name", "address", "account")  # found as candidates only
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A match never starts inside a run of digits, so long runs are read once.
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
LOOSE_PHONE = re.compile(r"(?<![\w+.,-])\(?[0-9]{2,5}\)?(?:[ ./-][0-9]{2,8}){1,4}(?![\w-]|[.,][0-9])")
LOOSE_EMAIL = re.compile(r"\b[A-Za-z0-9._]{1,64} ?[(\[]at[)\]] ?[A-Za-z0-9-]{1,63} ?[(\[]dot[)\]] ?[A-Za-z]{2,}")
_STREET = r"(?:Street|St|Road|Rd|Avenue|Ave|Lane|Ln|Drive|Dr|Boulevard|Blvd|Way|Square|Court|Place)\b"
ADDRESS = re.compile(
    rf"\b[0-9]{{1,5}}[a-z]?,? (?:[A-Z][\w'-]+ ){{1,3}}{_STREET}(?:,? [A-Z][a-z]+)*(?:,? (?:[A-Z]{{2}} )?[0-9]{{5}}\b)?"
    r"|\b[A-ZÄÖÜ][\w-]{0,60}(?:straße|strasse|weg|platz|gasse|allee) [0-9]{1,4}[a-z]?\b(?:, [0-9]{5} [A-ZÄÖÜ]\w+)?"
    r"|\b[0-9]{1,4},? (?:rue|avenue|boulevard|place) (?:(?:de|du|des|la|le) |de l')*[A-ZÉ][\w-]+(?:, [0-9]{5} [A-ZÉ]\w+)?"
    r"|\b(?:Calle|Avenida|Plaza) (?:(?:de|del|la|los) )*[A-ZÁÉ]\w+,? [0-9]{1,4}\b(?:, [0-9]{5} [A-ZÁÉ]\w+)?"
)
ACCOUNT = re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b")
NAME = re.compile(r"\b(?:(?:Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Madame|Monsieur|Señor|Señora)\.? )?[A-ZÀ-Þ][a-zß-ÿ]+(?: [A-Z]\.)?(?: [A-ZÀ-Þ][a-zß-ÿ]+(?:-[A-ZÀ-Þ][a-zß-ÿ]+)?){1,2}\b|\b(?:Mr|Mrs|Ms|Dr|Prof|Herr|Frau)\.? [A-ZÀ-Þ][a-zß-ÿ]+\b")
TITLE = re.compile(r"(?:Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Madame|Monsieur|Señor|Señora)\b\.? ?")
GIVEN = frozenset(
    """Adam Ahmed Alexander Alice Amit Ana Andrea Andrew Anita Anna Anne Antonio Barbara Ben Carlos Carmen Charles Christine Claire
    Daniel David Elena Elizabeth Emily Emma Eva Fatima Felix Francisco Frank George Hans Helen Isabel Jack James Jane Javier Jean
    Jennifer John Jose José Joseph Juan Julia Karen Karl Laura Linda Lisa Louis Lucas Luis Maria María Marie Mark Martin Mary
    Michael Miguel Mohammed Nicole Olivia Pablo Patricia Paul Peter Pierre Priya Rahul Richard Robert Sarah Sofia Sophie Stefan
    Susan Thomas Ursula William""".split()
)
ENDINGS = ("com", "org", "net", "edu", "de", "fr", "es", "uk")
CUES = {
    "email": "mail|contact|write|reach", "phone": "call|phone|tel|fax|mobile|contact|reach|ring", "ip": "ip|host|server|from|login",
    "card": "card|visa|mastercard|credit|debit|pay", "name": "name|named|dear|contact|by|signed|call|am|is|regards", "address": "address|at|live|lives|to|in|from",
    "account": "iban|account|konto|compte|cuenta|transfer|pay",
}
CUES = {kind: re.compile(rf"(?i)\b({words})\W*(\w+\W+)?$") for kind, words in CUES.items()}
SPAN = "array<struct<kind:string,start:long,end:long,votes:int>>"


def luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _emails(text: str):
    last, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            last = domain.end()
            yield start, last
        at = text.find("@", last if domain else at + 1)


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of the four patterns, by kind and then start."""
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    # int() refuses very long numbers, so a part's length is checked first.
    small = lambda part: len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255
    found = [("email", *span) for span in _emails(text)]
    if re.search("[0-9]", text):
        found += [("ip", *m.span()) for m in IP.finditer(text) if all(map(small, m[0].split(".")))]
        found += [("card", *m.span()) for m in CARD.finditer(text) if 13 <= len(digits(m)) <= 19 and luhn(digits(m))]
        found += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(digits(m)) <= 15]
    return found


def _checks_out(account: str) -> bool:
    """Whether an international account number has the right check digits."""
    plain = account.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def votes(text: str, kind: str, start: int, end: int) -> int:
    """Votes of form (1), gazetteer (2) and context (4) for a span."""
    found = text[start:end]
    digits = re.sub("[^0-9]", "", found)
    if kind == "email":
        form, listed = found[0].isalnum(), found.lower().endswith(ENDINGS)
    elif kind == "ip":
        form, listed = not re.search(r"\b0[0-9]", found), 0 < int(found.split(".")[0]) < 224
    elif kind == "card":
        form, listed = len({len(p) for p in re.split("[ -]", found)[:-1]}) < 2, digits[0] in "3456"
    elif kind == "phone":
        form, listed = len(set(re.findall("[./-]", found))) < 2 and 9 <= len(digits) <= 15, found[0] == "+" or digits[0] == "0" or len(digits) == 10 and digits[0] not in "01"
    elif kind == "name":
        title = TITLE.match(found)
        form, listed = bool(title) or bool(re.search(r" [A-Z]\. ", found)), found[title.end() if title else 0 :].split()[0] in GIVEN
    elif kind == "address":
        form, listed = bool(re.search("[0-9]{5}", found)), True
    else:
        form, listed = _checks_out(found), 15 <= len(found.replace(" ", "")) <= 34
    return form + 2 * listed + 4 * bool(CUES[kind].search(text[max(0, start - 40) : start]))


def _candidates(text: str, base: list) -> list:
    out, taken = [], bytearray(len(text))
    for _, a, b in base:
        taken[a:b] = b"\1" * (b - a)
    for kind, pattern in (("email", LOOSE_EMAIL), ("account", ACCOUNT), ("address", ADDRESS), ("phone", LOOSE_PHONE), ("name", NAME)):
        for m in pattern.finditer(text):
            if kind == "phone" and not 7 <= len(re.sub("[^0-9]", "", m[0])) <= 13:
                continue
            if taken.find(1, *m.span()) < 0:
                taken[m.start() : m.end()] = b"\1" * len(m[0])
                out.append((kind, *m.span(), votes(text, kind, *m.span())))
    return out


def _extract(batches):
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("votes", pa.int32())]))
    named = lambda spans: [dict(zip(("kind", "start", "end", "votes"), s, strict=True)) for s in spans]
    for batch in batches:
        texts = [t or "" for t in batch.column("text").to_pylist()]
        base = [base_spans(t) for t in texts]
        more = [_candidates(t, b) for t, b in zip(texts, base, strict=True)]
        columns = [pa.array([named((*s, votes(t, *s)) for s in b) for t, b in zip(texts, base, strict=True)], kind), pa.array([named(m) for m in more], kind)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "base", "candidates"])


def accepted_votes(counts: dict[int, int]) -> list[int]:
    """Vote patterns that the final classifier takes for personal data."""
    votes = np.array([[v >> k & 1 for k in range(3)] for v in range(8)], float)
    n = np.array([counts.get(v, 0) for v in range(8)], float) + 0.1
    chance = 0.1 + 0.8 * votes.mean(1)
    for _ in range(50):
        hit, miss = n * chance, n * (1 - chance)
        yes, no = (hit @ votes + 1) / (hit.sum() + 2), (miss @ votes + 1) / (miss.sum() + 2)
        a = hit.sum() * np.prod(np.where(votes == 1, yes, 1 - yes), 1)
        chance = a / (a + miss.sum() * np.prod(np.where(votes == 1, no, 1 - no), 1))
    x, beta = np.c_[np.ones(8), votes], np.zeros(4)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        beta += np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(4), x.T @ (n * (chance - p)) - 0.1 * beta)
    return [v for v in range(8) if x[v] @ beta > 0]


def find_personal_data(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """doc_id with its ``base`` and ``added`` spans."""
    checkpoint_root(spark)
    found = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_extract, f"doc_id long, base {SPAN}, candidates {SPAN}").checkpoint()
    patterns = found.select(F.explode("base").alias("s")).unionAll(found.select(F.explode("candidates"))).groupBy("s.kind", "s.votes").count()
    counts = defaultdict(dict)
    for r in patterns.collect():  # at most 8 rows for each kind
        counts[r.kind][r.votes] = r["count"]
    taken = [f"{kind}{v}" for kind, n in counts.items() for v in accepted_votes(n)]
    return found.select("doc_id", "base", F.filter("candidates", lambda s: F.concat(s["kind"], s["votes"].cast("string")).isin(taken)).alias("added"))
