from __future__ import annotations

from walletlake.llm.license_notices import license_texts
from walletlake.llm.license_scan import scan_licenses

SCHEMA = "file_id long, path string, text string, license string, directory int"
PROSE = "The tool reads a table under the given path and writes this report.\n" * 4


def scan(spark, files):
    rows = [(i, path, text, "x", 1) for i, (path, text) in enumerate(files)]
    return {r["path"]: (r["license"], r["own_license"], r["inherited_from"]) for r in
            scan_licenses(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_own_notice_then_nearest_directory(spark):
    mit, apache = "Released under the MIT License.", "Licensed under the Apache License, Version 2.0."
    found = scan(spark, [
        ("a/LICENSE", mit), ("a/b/COPYING.txt", PROSE + apache), ("a/one.py", PROSE), ("a/b/two.py", PROSE),
        ("a/b/c/d/three.py", PROSE), ("a/bc/four.py", PROSE), ("a/b/own.py", f"# Copyright 2020 Some Body. {mit}\n" + PROSE),
        ("other/five.py", PROSE), ("top.py", PROSE), ("other/licensed.py", apache)])
    assert found["a/one.py"] == ("MIT", None, "a")
    assert found["a/b/two.py"] == found["a/b/c/d/three.py"] == ("Apache-2.0", None, "a/b")
    assert found["a/bc/four.py"] == ("MIT", None, "a")
    assert found["a/b/own.py"] == ("MIT", "MIT", None)
    assert found["other/five.py"] == found["top.py"] == (None, None, None)
    assert found["other/licensed.py"] == ("Apache-2.0", "Apache-2.0", None)


def test_a_notice_over_several_lines_counts_in_a_licence_file(spark):
    text = "This work is licensed\nunder the GNU General\nPublic License, version 3."
    found = scan(spark, [("/x/LICENSE", text), ("/x/y", PROSE), ("/z/LICENSE.md", PROSE), ("/z/q", PROSE)])
    assert found["/x/y"] == ("GPL-3.0", None, "/x") and found["/z/q"] == (None, None, None)


def test_every_delivered_notice_is_found(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").withColumnRenamed("source", "path")
    found = scan_licenses(docs, file_id="doc_id").where("own_license is not null")
    stated = docs.where("lower(text) rlike '(licensed|released) under'").select("doc_id")
    assert sorted(r[0] for r in found.select("file_id").collect()) == sorted(r[0] for r in stated.collect())


def test_odd_files(spark, odd_texts):
    rows = [(i, None if i % 3 == 0 else f"d{i % 2}/LICENSE", t, None, None) for i, t in enumerate(odd_texts)]
    files = spark.createDataFrame(rows, SCHEMA)
    assert scan_licenses(files).count() == len(odd_texts)
    assert scan_licenses(files.where("false")).count() == 0


def test_similar_and_unknown_licences_are_told_apart(spark):
    stated = {
        "Licensed under CC BY-SA 4.0.": "CC-BY-SA-4.0", "Licensed under CC BY 4.0.": "CC-BY-4.0",
        "This work is licensed under the GNU Affero General Public License, version 3.": "AGPL-3.0",
        "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0",
        "Released under the ISC License.": "ISC", "Released under the Proprietary License.": None,
        "All documents released under this License stay free.": None, "She studied at MIT, cc her.": None}
    found = scan(spark, [(f"{i}/x", f"{PROSE}{text}\n{PROSE}") for i, text in enumerate(stated)]
                 + [(f"prose/{i}", PROSE) for i in range(40)])
    assert [found[f"{i}/x"][1] for i in range(len(stated))] == list(stated.values())


def test_wrapped_headers_and_notices_in_long_lines_are_found(spark):
    header = """
# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.
"""
    line = " ".join(f"word{i * i % 797}" for i in range(800))
    found = scan(spark, [("a", PROSE + header + PROSE), ("b", f"{line} Licensed under the Apache License, Version 2.0."),
                         ("c", f"{line} Licensed under the Apache\nLicense, Version 2.0. {line}")] + [(f"prose/{i}", PROSE) for i in range(40)])
    assert [found[x][1] for x in "abc"] == ["GPL-3.0", "Apache-2.0", "Apache-2.0"]


def test_full_texts_are_told_apart(spark):
    texts = license_texts()
    found = scan(spark, [(f"{name}/LICENSE", f"Copyright 2020 Some Body\n\n{text}") for name, text in texts.items()]
                 + [(f"{name}/file", PROSE) for name in texts] + [(f"prose/{i}", PROSE) for i in range(200)])
    assert {name: found[f"{name}/file"][0] for name in texts} == {name: name for name in texts}
