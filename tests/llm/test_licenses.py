"""Test license detection. The copyright holders are fictional."""

import textwrap

import pyarrow as pa

from meterledger.llm import licenses
from meterledger.llm.license_catalog import APACHE_HEADER, BSD_2, BSD_3, MIT
from tests.llm.samples import corpus, table
from tests.samples import collect_sorted_tuples


def format_as_comment(text: str) -> str:
    return textwrap.indent(textwrap.fill(text, 37), " * ")


# Each case is (text, license matching the whole text, licenses contained in the text).
CASES = [
    (f"MIT License\n\nCopyright (c) 2031 Nobody Ltd\n\n{MIT}\n", "MIT", ["MIT"]),
    (
        format_as_comment(MIT.replace("sublicense", "sub-licence")).upper(),
        "MIT",
        ["MIT"],
    ),
    (f"{MIT} The Software shall be used for good.", None, []),
    (MIT.replace("without\nrestriction", "with\nrestriction"), None, []),
    (
        "© 2031 Nobody\r\nAll rights reserved.\r\n" + BSD_2.replace("HOLDER", "OWNER"),
        "BSD-2-Clause",
        ["BSD-2-Clause"],
    ),
    (BSD_3.replace("1.", "*").replace("3.", "(c)"), "BSD-3-Clause", ["BSD-3-Clause"]),
    (
        f"/*\n{format_as_comment(APACHE_HEADER)}\n */\n\nint main() {{}}",
        None,
        ["Apache-2.0"],
    ),
    (
        "Words.\n" * 30_000
        + "Released under the MIT licence!\nLicensed under CC BY-NC 4.0",
        None,
        ["CC-BY-NC-4.0", "MIT"],
    ),
    ("This is not released under the MIT License.", None, []),
    ("", None, []),
    (None, None, []),
]


def test_matches_reformatted_licenses_but_not_modified_terms(spark):
    rows = [(doc_id, text) for doc_id, (text, _, _) in enumerate(CASES)]
    result_df = licenses.scan_licenses(corpus(spark, [(None, MIT), *rows, rows[0]]))
    expected = [(doc_id, *matches) for doc_id, (_, *matches) in enumerate(CASES)]
    assert collect_sorted_tuples(result_df, "doc_id", "license", "licenses") == [
        (None, "MIT", ["MIT"]),
        *expected,
    ]


def test_supports_custom_license_catalog(spark):
    catalog_rows = [
        ("B", "Do as you please."),
        ("A", "do as you PLEASE"),
        ("C", "..."),
        (None, "x"),
    ]
    digests = licenses.compute_license_digests(
        table(spark, catalog_rows, license=pa.utf8(), text=pa.utf8())
    )
    result_df = licenses.scan_licenses(
        corpus(spark, [(1, "Do as\nyou please"), (2, "")]), digests
    )
    assert collect_sorted_tuples(result_df, "doc_id", "license", "licenses") == [
        (1, "A", ["A", "B"]),
        (2, None, []),
    ]
