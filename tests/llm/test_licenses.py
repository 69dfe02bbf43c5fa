"""Tests for license detection. The copyright holders and the in-house license are fictional."""

import random
import textwrap

from minutebars.llm.license_texts import LICENSE_TEXTS
from minutebars.llm.licenses import read_licenses, scan_licenses
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, prose
from tests.support import assert_same_rows, collect_rows


def test_matching_allows_cosmetic_but_not_substantive_changes(spark):
    mit = LICENSE_TEXTS["MIT"]
    bsd = LICENSE_TEXTS["BSD-3-Clause"]
    filler = prose(random.Random(13), 50_000)
    commented = textwrap.indent(textwrap.fill(mit, 50), " * ").replace("\n", "\r\n")
    british = mit.replace("sublicense", "sub-licence").replace(
        '"Software"', "“Software”"
    )
    bulleted = (
        bsd.replace("1.", "*").replace("2.", "(b)").replace("HOLDER OR", "OWNER OR")
    )
    cases = [
        (f"MIT License\n\nCopyright (c) 2031 Example Person\n\n{mit}\n", ["MIT"], True),
        (f"/*\n * © Example Ltd\n{commented}\n */", ["MIT"], True),
        (british.upper(), ["MIT"], True),
        (
            f"Copyright 1999 Example\nAll rights reserved.\n\n{bulleted}",
            ["BSD-3-Clause"],
            True,
        ),
        (LICENSE_TEXTS["BSD-2-Clause"].replace(" and ", " & "), ["BSD-2-Clause"], True),
        (mit.replace("free of charge", "for a fee"), [], False),
        (f"{mit} Not for commercial use.", [], False),
        (f"{filler}\nLicenced under CC BY-NC 4.0.", ["CC-BY-NC-4.0"], False),
        (
            f"x\n\n{LICENSE_TEXTS['MPL-2.0']}\n\n# SPDX-License-Identifier: ISC",
            ["ISC", "MPL-2.0"],
            False,
        ),
        ("Text.\nAll rights reserved.", ["LicenseRef-All-Rights-Reserved"], False),
        ("It is not released under the MIT License.", [], False),
        *((text, [], False) for text in EDGE_CASE_TEXTS),
    ]
    cases = [*enumerate(cases), (0, cases[0]), (None, cases[7]), (1, cases[5])]
    scanned = scan_licenses(
        make_documents_df(spark, [(doc_id, case[0]) for doc_id, case in cases])
    )
    assert_same_rows(
        scanned.drop("canonical_sha256"),
        [(doc_id, *case[1:]) for doc_id, case in cases],
    )


def test_matches_licenses_from_directory_without_broadcast(spark, as_if_huge, tmp_path):
    for name in ("House-1.0", "House-1.1"):
        (tmp_path / f"{name}.txt").write_text(
            "Copyright <year> <name>\nUse this programme freely."
        )
    docs = make_documents_df(
        spark, [(1, "use this\nprogram, freely"), (2, None), (3, "Copyright 2030 X")]
    )
    actual = sorted(
        collect_rows(scan_licenses(docs, read_licenses(spark, str(tmp_path))))
    )
    assert actual[0][:3] == (1, ["House-1.0", "House-1.1"], True)
    assert actual[1:] == [(2, [], False, None), (3, [], False, None)]


def test_empty_input_returns_no_licenses(spark):
    assert scan_licenses(make_documents_df(spark, [])).collect() == []
