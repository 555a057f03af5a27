import re
import textwrap
import time
from pathlib import Path

import pytest

from larder.llm import license_catalog, queries
from larder.llm.licenses import scan_licenses
from larder.sources.tables import create_small_df
from tests.llm.support import (
    collect_by_id,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
)

# Debian-based systems ship the standard license texts in this directory, under these file names.
SYSTEM_LICENSES_DIR = Path("/usr/share/common-licenses")
SYSTEM_LICENSE_IDS = {
    "Apache-2.0": "Apache-2.0",
    "Artistic": "Artistic-1.0-Perl",
    "BSD": "BSD-3-Clause",
    "CC0-1.0": "CC0-1.0",
    "GFDL-1.2": "GFDL-1.2",
    "GFDL-1.3": "GFDL-1.3",
    "GPL-1": "GPL-1.0",
    "GPL-2": "GPL-2.0",
    "GPL-3": "GPL-3.0",
    "LGPL-2": "LGPL-2.0",
    "LGPL-2.1": "LGPL-2.1",
    "LGPL-3": "LGPL-3.0",
    "MPL-1.1": "MPL-1.1",
    "MPL-2.0": "MPL-2.0",
}


def scan_texts(spark, texts):
    return (
        scan_licenses(create_documents_df(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )


def get_license_text(license_id):
    return next(
        text for name, _, text in license_catalog.known_texts() if name == license_id
    )


def test_matching_tolerates_only_cosmetic_changes(spark):
    # The copyright holders are fictional.
    mit = get_license_text("MIT")
    bsd = get_license_text("BSD-3-Clause")
    commented = textwrap.indent(textwrap.fill(mit.upper(), 37).replace('"', "”"), " * ")
    bulleted = (
        bsd.replace("1. ", "* ").replace("2. ", "(b) ").replace("HOLDER ", "OWNER ")
    )
    cases = [
        (
            f"The MIT Licence\n\nCopyright (c) 2031 Ann Example\n{commented}",
            "MIT",
            "text",
        ),
        (f"© Example Org\nAll rights reserved.\n\n{bulleted}", "BSD-3-Clause", "text"),
        (
            f"{generate_text(1, 30)}\n\n# {get_license_text('Apache-2.0').strip()}\n\n{generate_text(2, 9)}",
            "Apache-2.0",
            "paragraph",
        ),
        (
            f"{generate_text(3, 30)}\nLICENCED under the apache licence v2\r\nmore",
            "Apache-2.0",
            "line",
        ),
        (
            "Copyright 2031 Ann Example. All rights reserved.\ntext",
            "LicenseRef-All-Rights-Reserved",
            "line",
        ),
        (
            "All rights reserved.\nLicensed under CC BY-NC 4.0.\nLicense: MIT",
            "CC-BY-NC-4.0",
            "line",
        ),
        (mit.replace("free of charge", "for a fee"), None, None),
        ("This is not released under the MIT License.", None, None),
        ("Licensed under the Apache License, Version 1.1.", None, None),
    ]
    actual = collect_by_id(
        scan_licenses(
            create_documents_df(spark, [(n, case[0]) for n, case in enumerate(cases)])
        )
    )
    assert [(actual[n].license, actual[n].scope) for n in range(len(cases))] == [
        c[1:] for c in cases
    ]
    assert actual[5].licenses == [
        "CC-BY-NC-4.0",
        "LicenseRef-All-Rights-Reserved",
        "MIT",
    ]
    assert actual[5].terms == "restricted"


@pytest.mark.skipif(
    not SYSTEM_LICENSES_DIR.is_dir(), reason="this system has no licence texts"
)
def test_full_license_texts_match_regardless_of_formatting(spark):
    cases = []
    for name, license_id in SYSTEM_LICENSE_IDS.items():
        text = (SYSTEM_LICENSES_DIR / name).read_text()
        # The copyright holder is fictional.
        holder_pattern = r"\[yyyy\] \[name.*\]|<year> +<name of author>|(?i:the regents|the university)"
        variants = [
            text,
            " ".join(text.split()),
            textwrap.indent(textwrap.fill(" ".join(text.upper().split()), 53), " * "),
            "Copyright 2031 Ann Example\n\n" + text.replace("\n", "\r\n"),
            re.sub(holder_pattern, "2031 Example Org", text),
            text.partition("END OF TERMS")[0],
        ]
        cases += [(variant, license_id) for variant in variants]
        edited = text.replace(" without ", " with ", 1).replace(" not ", " ", 1)
        cases += [(edited, None), (f"{text} Not for resale.", None)]
    actual = scan_texts(spark, [text for text, _ in cases])
    full_text_matches = [
        row.licenses if row.scope == "text" else [None] for row in actual
    ]
    assert full_text_matches == [[license_id] for _, license_id in cases]
    assert "reserved" not in {row.terms for row in actual}


def test_detects_notice_after_copyright_statement(spark):
    cases = {
        "Copyright 2020 Foo. Released under the MIT License.": "MIT",
        "Intro © 2020 Foo, Inc. This file is available under the terms of GNU GPL v2": "GPL-2.0",
        "// (c) 2020 Foo\n// SPDX-License-Identifier: AGPL-3.0\ncode": "AGPL-3.0",
        "Copyright 2020 Foo. Not released under the MIT License.": None,
        f"Copyright 2020 Foo\nFor private use only.\n{get_license_text('MIT')}": None,
    }
    assert [row.license for row in scan_texts(spark, cases)] == list(cases.values())


def test_scans_long_repetitive_input_within_time_limit(spark):
    fillers = [
        " " * 100,
        "\n" * 10,
        ". " * 5,
        "©" * 5,
        "copyright 2020 ",
        "in no event shall ",
    ]
    texts = [
        f"Copyright 2020 Foo{filler * 10_000}x\nLicense: MIT" for filler in fillers
    ]
    start = time.perf_counter()
    assert {row.license for row in scan_texts(spark, texts)} == {"MIT"}
    assert time.perf_counter() - start < 60


def test_detects_all_notices_in_sample(spark, sample, sample_documents):
    notices = {
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Released under the MIT License.": "MIT",
        "All rights reserved.": "LicenseRef-All-Rights-Reserved",
    }
    actual = collect_by_id(queries.document_licenses(spark, sample))
    for doc in sample_documents.to_pylist():
        expected = {
            notices[line] for line in doc["text"].split("\n") if line in notices
        }
        assert actual[doc["doc_id"]].licenses == sorted(expected)


def test_custom_catalog_and_edge_case_rows(spark, odd, no_documents):
    catalog = [
        ("House", "permissive", generate_text(6, 40)),
        ("Blank", "permissive", "--"),
        ("None", None, None),
    ]
    catalog = create_small_df(
        spark, catalog, "license string, terms string, text string"
    )
    result = scan_licenses(odd, catalog)
    assert "Python" not in result._jdf.queryExecution().executedPlan().toString()
    rows = result.collect()
    assert len(rows) == len(make_edge_case_rows())
    assert [(row.doc_id, row.license) for row in rows if row.licenses] == [
        (6, "House")
    ] * 2
    assert scan_licenses(no_documents, catalog).count() == 0
