from seriesflow.operators import catalog
from seriesflow.sources.defaults import HEADLINE_SERIES, build_default_catalog
from tests.builders import monthly, collect_sorted


def test_length_limits_count_code_points(frames):
    entries = frames.catalog(
        [(1, "\U0001f4c8" * 20, "é" * 100), (1, "X" * 21, "n" * 101)]
    )
    assert collect_sorted(
        catalog.find_invalid_entries(entries), "entry_id", "problems"
    ) == [(2, ["series_id_too_long", "series_name_too_long"])]


def test_deduplicates_pairs_keeping_first_valid_entry(frames):
    entries = frames.catalog([(1, "A", None), (1, "A"), (1, "A"), (1, "B", None)])
    assert collect_sorted(catalog.get_catalog_pairs(entries)) == [
        (1, "A", 2),
        (1, "B", None),
    ]


def test_detects_every_drift_type(frames):
    entries = frames.catalog(
        [(1, "SAME", "Stored name"), (2, "SAME", "Other"), (1, "RENAMED"), (1, "NEW")]
    )
    dimension = frames.dimension("SAME", "RENAMED", "OLD")
    assert collect_sorted(
        catalog.detect_catalog_drift(
            entries, dimension, frames.facts(monthly("STRAY", [1, 2]))
        )
    ) == [
        ("NEW", "not_added", 1, 0),
        ("OLD", "retired", 0, 0),
        ("RENAMED", "outdated", 1, 0),
        ("STRAY", "orphaned", 0, 2),
    ]


def test_default_catalog_lists_headline_series_in_order_per_entity(frames):
    entries = build_default_catalog(frames.of("entity_id long", [(7,), (8,), (7,)]))
    assert catalog.find_invalid_entries(entries).isEmpty()
    assert [
        row[1:] for row in collect_sorted(entries, "entry_id", "entity_id", "series_id")
    ] == [(entity_id, series[0]) for entity_id in (7, 8) for series in HEADLINE_SERIES]
