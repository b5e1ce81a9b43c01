"""Test that license detection ignores formatting and spelling variants but not wording changes."""

import textwrap

from slotcast.llm.license_texts import MIT, iter_license_texts
from slotcast.llm.licenses import read_catalogue, scan_licenses
from tests.compare import rows
from tests.llm.samples import documents, make_edge_case_rows


def test_license_match_depends_only_on_wording(spark):
    commented = textwrap.fill(MIT, 50, initial_indent=" * ", subsequent_indent=" * ")
    respelled = MIT.replace("sublicense", "sub-licence").replace(
        "COPYRIGHT HOLD", "COPYRIGHT\nOWN"
    )
    bsd = next(text for name, text in iter_license_texts() if name == "BSD-3-Clause")
    bulleted = bsd.replace("1. ", "- ").replace("2. ", "- ").replace("3. ", "(c) ")
    # The copyright holders are fictional.
    cases = [
        (f"The MIT Licence\n\nCopyright (c) 2031 Nobody Ltd.\n\n{MIT}", "MIT", ["MIT"]),
        (f"/* © 2031 Nobody\r\n{commented.swapcase()}\n */", "MIT", ["MIT"]),
        (
            respelled.replace(" and associated", " & associated").replace('"', "”"),
            "MIT",
            ["MIT"],
        ),
        (
            f"(C) 2031 Nobody\nAll rights reserved.\n{bulleted}",
            "BSD-3-Clause",
            ["BSD-3-Clause"],
        ),
        (MIT.replace("free of charge", "for a fee"), None, []),
        (f"{MIT}\nIt must be used for good.", None, []),
        (
            "Notes.\nLicensed under CC BY-NC 4.0.\n# SPDX-License-Identifier: ISC",
            None,
            ["CC-BY-NC-4.0", "ISC"],
        ),
        ("Notes.\nThis is not released under the MIT License.", None, []),
    ]
    docs_df = documents(
        spark, [(doc_id, text) for doc_id, (text, *_) in enumerate(cases)]
    )
    assert rows(scan_licenses(docs_df), "doc_id", "text_license", "licenses") == [
        (doc_id, *expected) for doc_id, (_, *expected) in enumerate(cases)
    ]


def test_edge_case_rows_do_not_match_blank_catalogue_entry(spark, tmp_path):
    (tmp_path / "Own-1.0.txt").write_text("Do as you please,\nwhilst you can.")
    (tmp_path / "Blank.txt").write_text("...")
    docs_df = documents(
        spark, [*make_edge_case_rows(), (1, "DO AS YOU PLEASE WHILE YOU CAN!")]
    )
    actual = rows(
        scan_licenses(docs_df, read_catalogue(spark, str(tmp_path))),
        "doc_id",
        "licenses",
    )
    assert len(actual) == len(set(make_edge_case_rows())) + 1
    assert [row for row in actual if row[1]] == [(1, ["Own-1.0"])]
