"""Licence notices among made-up ordinary sentences."""

from leadlens.llm.licences import find_licences


def test_families_and_ordinary_text(spark):
    plain = "The river was low that year. Nobody had a license to fish there.\nWe went home"
    texts = [
        f"{plain}\nLicensed under the Apache License, Version 1.1.\n{plain}",
        "é Released under the MIT License.",
        "This work is licensed under the GNU General Public License, version 2.",
        "Licensed under CC BY-NC 3.0.",
        plain,
        None,
        "",
        "Released under the MIT License.",
    ]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, family string")
    found = sorted((r.doc_id, r.family) for r in find_licences(spark, docs).collect())
    assert found == [(0, "apache"), (1, "mit"), (2, "gpl"), (3, "cc_by_nc"), (7, "mit")]
    assert find_licences(spark, docs.where("false")).count() == 0


def test_wrapped_headers_and_further_families(spark):
    header = """# Tools for maps
#
# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU {}General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.
#
import os
"""
    texts = [
        header.format(""),
        header.format("Affero "),
        "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that the notice appears.",
        "This program and the accompanying materials are made\navailable under the terms of the Eclipse Public License 2.0",
        "A map\nLicensed under CC0 1.0\nof the town",
        "This is free and unencumbered software released into the public domain.",
        "The river was low\nand the boats were\nreleased under the bridge.",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = sorted(find_licences(spark, docs).collect())
    assert [(r.doc_id, r.family) for r in rows] == list(enumerate(["gpl", "agpl", "isc", "epl", "cc0", "unlicense"]))
    assert rows[0].start_byte == header.index("# This") and rows[4].paragraph == "Licensed under CC0 1.0"
