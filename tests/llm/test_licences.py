"""Tests for licence detection against known results and a Python cosine reference. Files and authors are fictional."""

import math
import random
import re
import textwrap
from collections import Counter

import pytest
from pyspark.sql import functions as F

from refundery.llm.licence_templates import (
    APACHE_NOTICE,
    MIT,
    RIGHTS_RESERVED,
    TEMPLATES,
)
from refundery.llm.licences import scan_licences
from tests.compare import get_executed_plan, sort_rows, collect_sorted
from tests.llm.corpus import make_df, prose, with_conflicting_columns

SCHEMA = "doc_id long, path string, text string"


def format_as_comment(text: str, prefix: str) -> str:
    return textwrap.indent(textwrap.fill(text, 60), prefix)


def in_paragraphs(licence: str) -> str:
    template = next(text for name, text in TEMPLATES if name == licence)
    return re.sub(r"(?<=[.:])\n", "\n\n", template.strip())


def test_files_declare_or_inherit_from_the_nearest_licence_file(spark):
    bsd = next(text for name, text in TEMPLATES if name == "BSD-3-Clause")
    header = "Copyright (c) 2031 Zorblat Quux\n"
    long_text = prose(random.Random(0), 8000)
    own, unlicensed = "own", (None, None, None)
    from_root = ("MIT", "inherited", "a/LICENSE")
    from_vendor = ("GPL-2.0", "inherited", "a/vendor/COPYING.txt")
    cases = [
        ("a/LICENSE", header + MIT, ("MIT", own)),
        ("a/src/deep/er/main.c", "int main;", from_root),
        ("/a//./empty.c", "", from_root),
        ("a/null.c", None, from_root),
        ("a/vendored/x.c", "We talked about a license for the dog.", from_root),
        ("a/src/license.py", "print()", from_root),
        (
            "a/src/own.py",
            f"# {header}{format_as_comment(APACHE_NOTICE, '# ')}\nx = 1",
            ("Apache-2.0", own),
        ),
        (
            "a/src/bsd.c",
            f"/* {header} * All rights reserved.\n *\n{format_as_comment(bsd, ' * ')} */",
            ("BSD-3-Clause", own),
        ),
        (
            "a/src/tag.go",
            "// SPDX-License-Identifier: MPL-2.0\npackage tag",
            ("MPL-2.0", own),
        ),
        (
            "a/book.txt",
            f"{long_text}\nLicensed under CC BY-NC 4.0.\n{long_text}",
            ("CC-BY-NC-4.0", own),
        ),
        (
            "a/notes.sh",
            "# note\n" * 50_000 + "# Released under the ISC License.",
            ("ISC", own),
        ),
        (
            "a/vendor/COPYING.txt",
            "GNU GENERAL PUBLIC LICENSE\nVersion 2, June 1991\n\n" + long_text,
            ("GPL-2.0", own),
        ),
        ("a/vendor/lib/x.c", "int x;", from_vendor),
        ("a/odd/LICENCE.md", "Ask Zorblat first.", ("NOASSERTION", own)),
        ("a/odd/x.c", "int x;", ("NOASSERTION", "inherited", "a/odd/LICENCE.md")),
        ("ab/x.c", "int x;", unlicensed),
        ("b/page", "© 2031 Zorblat Quux. All rights reserved.", (RIGHTS_RESERVED, own)),
        (
            "b/both",
            "All rights reserved.\nReleased under the MIT License.",
            ("MIT", own),
        ),
        ("c/LICENSE-MIT", "Released under the MIT License.", ("MIT", own)),
        ("c/LICENSE-ISC", "Released under the ISC License.", ("ISC", own)),
        ("c/x.c", "int x;", ("ISC", "inherited", "c/LICENSE-ISC")),
        (None, "int x;", unlicensed),
        (None, "Released under the MIT License.", ("MIT", own)),
    ]
    cases += cases[:2]
    files_df = with_conflicting_columns(
        make_df(spark, [(None, path, text) for path, text, _ in cases], SCHEMA)
    )
    scanned_df = scan_licences(files_df.withColumn("licence", F.lit("extra")))
    expected = [(path, *(*result, path)[:3]) for path, _, result in cases]
    assert collect_sorted(
        scanned_df.select("path", "licence", "basis", "declared_in")
    ) == sort_rows(expected)
    assert "Python" not in get_executed_plan(scanned_df)


def test_lists_all_licences_of_a_file_or_directory_with_versions(spark):
    bsd = next(text for name, text in TEMPLATES if name == "BSD-3-Clause")
    cases = [
        ("dual/LICENSE-MIT", MIT, ["MIT"]),
        ("dual/LICENSE-APACHE", APACHE_NOTICE, ["Apache-2.0"]),
        ("dual/LICENSE-OTHER", "Ask Zorblat first.", ["NOASSERTION"]),
        ("dual/src/lib.rs", None, ["Apache-2.0", "MIT", "NOASSERTION"]),
        (
            "dual/src/tag.rs",
            "// SPDX-License-Identifier: (ISC OR Apache-2.0)\nfn f() {}",
            ["Apache-2.0", "ISC"],
        ),
        (
            "bundle/LICENSE",
            f"All rights reserved.\n{bsd}\n\nThe folder vendor:\n{MIT}",
            ["BSD-3-Clause", "MIT"],
        ),
        (
            "tags/later.c",
            "/* SPDX-License-Identifier: GPL-2.0-or-later WITH Zorblat-exception */",
            ["GPL-2.0"],
        ),
        ("tags/only.c", "// SPDX-License-Identifier: LGPL-2.1-only", ["LGPL-2.1"]),
        ("pages/old", "Licensed under CC BY-SA 3.0.", ["CC-BY-SA-3.0"]),
        (
            "pages/older",
            "Released under the GNU General Public License, version 1.",
            ["GPL-1.0"],
        ),
        ("pages/plain", "Nothing legal.", None),
    ]
    files_df = make_df(
        spark, [(n, path, text) for n, (path, text, _) in enumerate(cases)], SCHEMA
    )
    actual = {
        row.path: row.licences
        for row in scan_licences(files_df.withColumn("licences", F.lit(1))).collect()
    }
    assert actual == {path: licences for path, _, licences in cases}


def test_detects_multi_paragraph_licence_at_any_position(spark):
    header = "Copyright (c) 2031 Zorblat Quux\nAll rights reserved.\n\n"
    filler = prose(random.Random(2), 60)
    cases = []
    for licence in ("MIT", "BSD-2-Clause", "BSD-3-Clause", "ISC", "Zlib"):
        text = in_paragraphs(licence)
        comment = textwrap.indent(header + text, "# ", lambda line: True)
        layouts = {
            "plain": header + text,
            "amid_paragraphs": f"{filler}\n\n{text}\n\n{filler}",
            "amid_lines": f"{filler}\n{text}\n{filler}".replace("\n\n", "\n"),
            "before_docstring": f'{comment}\n\n"""{filler}"""\n',
            "against_docstring": f'{comment}\n"""{filler}"""\n'.replace("\n", "\r\n"),
            "without_last_word": f"{filler}\n\n{text.rpartition(' ')[0]}\n\n{filler}",
        }
        cases += [
            (f"a/{licence}/{layout}", body, licence) for layout, body in layouts.items()
        ]
    cases.append(("a/LICENSE", APACHE_NOTICE, "Apache-2.0"))
    scanned_df = scan_licences(
        make_df(
            spark, [(n, path, text) for n, (path, text, _) in enumerate(cases)], SCHEMA
        )
    )
    actual = {
        row.path: (row.licences, row.basis, row.similarity > 0.95)
        for row in scanned_df.collect()
    }
    assert actual == {path: ([licence], "own", True) for path, _, licence in cases}


def test_detects_consecutive_licences_separately(spark):
    bundles = [
        ["BSD-3-Clause"] * 2,
        ["BSD-2-Clause", "BSD-3-Clause"],
        ["BSD-2-Clause", "Zlib", "ISC", "MIT"],
    ]
    rows = [
        (n, "NOTICE", "\n\n".join(map(in_paragraphs, bundle)))
        for n, bundle in enumerate(bundles)
    ]
    actual = {
        row.doc_id: row.licences
        for row in scan_licences(make_df(spark, rows, SCHEMA)).collect()
    }
    assert actual == {n: sorted(set(bundle)) for n, bundle in enumerate(bundles)}


def test_every_template_is_recognised_as_its_own_licence(spark):
    files_df = make_df(
        spark,
        [(n, f"{n}/LICENSE", text) for n, (_, text) in enumerate(TEMPLATES)],
        SCHEMA,
    )
    actual = sorted(collect_sorted(scan_licences(files_df).select("doc_id", "licence")))
    assert actual == [(n, name) for n, (name, _) in enumerate(TEMPLATES)]


def test_similarity_is_the_cosine_of_tf_idf_vectors(spark):
    rng = random.Random(1)
    vocabulary = ["use", "copy", "sell", "keep", "name", "share", "alter", "free"]
    templates = [
        (f"L{n}", "license " + " ".join(rng.choices(vocabulary, k=6))) for n in range(5)
    ]
    texts = [
        "license " + " ".join(rng.choices([*vocabulary, "unheard"], k=7))
        for _ in range(30)
    ]

    def compute_tf_idf(text: str) -> dict[str, float]:
        weights = {
            term: (1 + math.log(count))
            * math.log(
                6 / max(sum(term in template.split() for _, template in templates), 1)
            )
            for term, count in Counter(re.findall(r"\w+", text)).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    def compute_max_similarity(text: str) -> float:
        vector = compute_tf_idf(text)
        return max(
            sum(
                weight * vector.get(term, 0)
                for term, weight in compute_tf_idf(template).items()
            )
            for _, template in templates
        )

    scanned_df = scan_licences(
        make_df(spark, [(n, "x", text) for n, text in enumerate(texts)], SCHEMA),
        templates,
        min_similarity=0,
    )
    actual = [
        similarity
        for _, similarity in sorted(
            collect_sorted(scanned_df.select("doc_id", "similarity"))
        )
    ]
    assert actual == pytest.approx(list(map(compute_max_similarity, texts)))


def test_empty_input_returns_no_rows(spark):
    assert scan_licences(make_df(spark, [], SCHEMA)).isEmpty()
