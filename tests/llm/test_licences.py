"""Tests for licence lookup by normalized text hash. All copyright holders are fictitious."""

import hashlib
import textwrap
from importlib.resources import files

from tests.comparison import assert_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    with_edge_cases,
    collect_by_id,
    documents,
    generate_prose,
)
from tillhouse.llm.licence_texts import LICENCE_BODIES
from tillhouse.llm.licences import scan_licences
from tillhouse.session import create_literal_df

MIT = LICENCE_BODIES["MIT"]
BSD = LICENCE_BODIES["BSD-3-Clause"]


def test_matching_ignores_only_non_substantive_differences(spark, assert_built_in):
    bulleted = (
        BSD.replace("1.", "*").replace("2.", "(b)").replace("HOLDER OR", "OWNER OR")
    )
    notices = "Released under the MIT licence. Licensed under CC BY-NC 4.0.\nAll rights reserved."
    cases = [
        *((text, [licence], "text") for licence, text in LICENCE_BODIES.items()),
        (
            f"The MIT License (MIT)\r\n\r\nCopyright (c) 2031 Nobody\r\n{MIT}",
            ["MIT"],
            "text",
        ),
        (textwrap.indent(textwrap.fill(MIT.upper(), 31), " * "), ["MIT"], "text"),
        (
            MIT.replace("sublicense", "sub-licence").replace(" and ", " & "),
            ["MIT"],
            "text",
        ),
        (
            f"© 2031 Example Ltd.\nAll rights reserved.\n{bulleted}",
            ["BSD-3-Clause"],
            "text",
        ),
        (MIT.replace("free of charge", "for a fee"), [], None),
        (f"{MIT} Use it only on Mondays.", [], None),
        (
            f"{generate_prose(1, 30)}\n{LICENCE_BODIES['MPL-2.0']}\n{generate_prose(2, 30)}",
            ["MPL-2.0"],
            "paragraph",
        ),
        (
            f"{generate_prose(3, 50_000)}\n{notices} {notices}",
            ["CC-BY-NC-4.0", "LicenseRef-All-Rights-Reserved", "MIT"],
            "sentence",
        ),
        (
            "// SPDX-License-Identifier: Apache-2.0\nint main;",
            ["Apache-2.0"],
            "sentence",
        ),
        ("This is not released under the MIT License.", [], None),
        *((text, [], None) for text in EDGE_CASE_TEXTS),
    ]
    result = scan_licences(
        with_edge_cases(documents(spark, [text for text, *_ in cases]))
    )
    actual = collect_by_id(result)
    assert [actual[i][1:3] for i in range(len(actual))] == [case[1:] for case in cases]
    assert_built_in(result)


def test_identifies_long_licences_from_full_text(spark):
    spdx_ids = (
        "Apache-2.0 MPL-2.0 GPL-2.0-only GPL-3.0-only LGPL-3.0-only Unlicense".split()
    )
    spdx_ids += ["CC0-1.0", "CC-BY-4.0", "CC-BY-SA-4.0"]
    licence_dir = files("tillhouse.llm") / "published_licences"
    texts = {
        spdx_id: (licence_dir / f"{spdx_id}.txt").read_text(encoding="utf-8")
        for spdx_id in spdx_ids
    }
    apache = texts["Apache-2.0"]
    cases = [
        *((text, [spdx_id]) for spdx_id, text in texts.items()),
        *(
            (textwrap.indent(text.upper(), "# "), [spdx_id])
            for spdx_id, text in texts.items()
        ),
        (apache.partition("APPENDIX")[0], ["Apache-2.0"]),
        # A fictitious copyright holder still matches; a fictitious change to the terms does not.
        (
            apache.replace("[yyyy] [name of copyright owner]", "2031 Nobody"),
            ["Apache-2.0"],
        ),
        (apache.replace("royalty-free", "royalty-bearing"), []),
    ]
    actual = collect_by_id(scan_licences(documents(spark, [text for text, _ in cases])))
    expected = [(licences, "text" if licences else None) for _, licences in cases]
    assert [actual[i][1:3] for i in range(len(cases))] == expected


def test_custom_catalog_handles_duplicates_and_missing_values(spark):
    catalog = [
        ("A", "Ask first."),
        ("B", "ask FIRST"),
        ("A", "Ask first."),
        ("C", "--"),
        ("D", None),
    ]
    catalog = create_literal_df(
        spark, [*catalog, (None, "x")], "licence string, text string"
    )
    result = scan_licences(documents(spark, ["Ask, first!", "..", "x"]), catalog)
    digest = hashlib.sha256(b"askfirst").hexdigest()
    assert_rows(
        result,
        [(0, ["A", "B"], "text", digest), (1, [], None, None), (2, [], None, None)],
    )
    assert scan_licences(documents(spark, ["x"]), catalog.limit(0)).first() == (
        0,
        [],
        None,
        None,
    )
    assert scan_licences(documents(spark, []), catalog).isEmpty()
