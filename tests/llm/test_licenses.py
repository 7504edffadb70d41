import random
import re

import pytest

from creditloom.llm.license_templates import TEMPLATES
from creditloom.llm.licenses import MatchConfig, scan_licenses
from creditloom.llm.queries import read_table
from tests.comparison import get_physical_plan
from tests.llm.corpus import collect_by_id, create_documents_df, generate_text


def test_detects_every_embedded_template_without_matching_similar_licenses(spark):
    templates = [
        (name, template)
        for name, variants in TEMPLATES.items()
        for template in variants
    ]
    comment_blocks = [
        template.upper().replace(" ", "\n * ") for _, template in templates
    ]
    docs = create_documents_df(
        spark,
        [
            f"{generate_text(n, n)} {template} {generate_text(n, 30)}"
            for n, template in enumerate(comment_blocks)
        ],
    )
    assert collect_by_id(scan_licenses(docs), "matches") == [
        [(name, 1.0, n, n + len(re.findall("[A-Za-z0-9]+", template)))]
        for n, (name, template) in enumerate(templates)
    ]
    assert "Exchange" not in get_physical_plan(scan_licenses(docs))


def test_edited_copies_match_exactly_when_containment_meets_threshold(spark):
    # A synthetic license, deliberately corrupted by replacing words.
    rng = random.Random(7)
    template = [f"clause{i}" for i in range(42)]
    edits = [set(rng.sample(range(42), rng.randrange(6))) for _ in range(300)]
    copies = [
        " ".join(
            "edited" if i in edited_positions else word
            for i, word in enumerate(template)
        )
        for edited_positions in edits
    ]
    docs = create_documents_df(
        spark,
        [
            f"{generate_text(n, 20)} {copy} {generate_text(n, 20)}"
            for n, copy in enumerate(copies)
        ],
    )
    containments = [
        sum(edited_positions.isdisjoint(range(i, i + 3)) for i in range(40)) / 40
        for edited_positions in edits
    ]
    actual = collect_by_id(
        scan_licenses(docs, {"Made-Up": [" ".join(template)]}), "matches.containment"
    )
    assert (
        actual
        == [[containment] if containment >= 0.8 else [] for containment in containments]
        and 0.8 in containments
    )


def test_ignores_scattered_shingles_and_matches_spanning_documents(spark):
    scattered_text = f"Released under the {generate_text(0, 40)} under the MIT {generate_text(1, 40)} the MIT License"
    multi_license_text = f"All rights reserved. {generate_text(2, 90)} Released under the MIT License. {generate_text(3, 9)} All rights reserved"
    actual = collect_by_id(
        scan_licenses(
            create_documents_df(
                spark, [scattered_text, "all rights", "reserved", multi_license_text]
            )
        ),
        "matches.license",
    )
    assert actual == [
        [],
        [],
        [],
        ["LicenseRef-All-Rights-Reserved", "MIT", "LicenseRef-All-Rights-Reserved"],
    ]


def test_scan_matches_substring_search_on_corpus(spark, delivery):
    notices = {
        "Apache-2.0": "Apache License",
        "CC-BY-NC-4.0": "CC BY-NC",
        "GPL-3.0": "General Public",
    }
    notices |= {
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
        "MIT": "MIT License",
    }
    docs = read_table(spark, delivery, "documents")
    expected = [
        [name for name, notice in notices.items() if notice in text]
        for text in collect_by_id(docs, "text")
    ]
    assert collect_by_id(scan_licenses(docs), "licenses") == expected and any(expected)


def test_band_count_is_derived_from_max_miss_probability(spark):
    assert (
        (1 - 0.6**3) ** MatchConfig().bands(5)
        <= 1e-3
        < (1 - 0.6**3) ** (MatchConfig().bands(5) - 1)
    )
    assert (
        MatchConfig(max_miss_probability=1e-6).bands(5)
        > MatchConfig().bands(5)
        > MatchConfig(min_containment=1).bands(5)
    )
    with pytest.raises(ValueError, match="Templates need"):
        scan_licenses(create_documents_df(spark, []), {"Short": ["two words"]})
