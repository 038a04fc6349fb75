"""Test that a line is removed as boilerplate only when it appears on enough pages of the same site."""

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    make_documents,
    add_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    run_sql,
    collect_sorted_tuples,
)
from wearcast.llm import reports
from wearcast.llm.boilerplate_lines import remove_boilerplate_lines
from wearcast.llm.definitions import LINE_DEDUP_SQL


def test_line_frequency_is_computed_per_site(spark, any_size):
    small_site = [(n, f"menu\n\nown {n}\n  footer \r", "aa", "small") for n in range(3)]
    large_site = [
        (n, f"menu\nown {n}" if n < 13 else f"own {n}", "aa", "large")
        for n in range(10, 16)
    ]
    skewed_site = [(n, f"own {n}\nbanner", "aa", "hot") for n in range(100, 400)]
    null_site = [(n, "menu", "aa", None) for n in range(20, 24)]
    edge_cases = [
        (30, "echo\necho\necho\necho", "aa", "lone"),
        (31, "menu", "aa", "small"),
    ]
    cleaned = remove_boilerplate_lines(
        make_documents(
            spark, small_site + large_site + skewed_site + null_site + edge_cases
        ),
        ratio=0.5,
    )
    actual = {
        row.doc_id: (row.text, row.n_lines, row.n_lines_removed)
        for row in cleaned.collect()
    }
    assert actual[0] == ("\nown 0", 4, 2)
    assert actual[10] == (
        "menu\nown 10",
        2,
        0,
    ), "a share equal to the ratio does not exceed it"
    assert actual[20] == ("menu", 1, 0)
    assert actual[30] == ("echo\necho\necho\necho", 4, 0)
    assert actual[31] == ("", 1, 1)
    assert all(actual[n] == (f"own {n}", 2, 1) for n in range(100, 400))
    assert "Python" not in get_physical_plan(
        cleaned
    ) and "Arrow" not in get_physical_plan(cleaned)


def test_edge_case_rows(spark, any_size):
    cleaned = remove_boilerplate_lines(
        add_conflicting_columns(make_documents(spark, EDGE_CASE_ROWS), "n_lines")
    )
    duplicated_text = dict(EDGE_CASE_ROWS)[10]
    expected = [
        (doc_id, "" if text == duplicated_text else text)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert sorted(collect_sorted_tuples(cleaned, "doc_id", "text"), key=repr) == sorted(
        expected, key=repr
    )
    assert collect_sorted_tuples(
        cleaned.filter("doc_id IN (1, 2)"), "n_lines", "n_lines_removed"
    ) == [(0, 0), (0, 0)]
    assert_conflicting_columns_preserved(cleaned)


def test_long_pages_with_many_boilerplate_lines(spark):
    boilerplate = "\n".join(f"line {n}" for n in range(20_000))
    cleaned = remove_boilerplate_lines(
        make_documents(spark, [(n, f"{boilerplate}\nown {n}") for n in range(3)])
    )
    assert collect_sorted_tuples(cleaned, "text", "n_lines_removed") == [
        (f"own {n}", 20_000) for n in range(3)
    ]


def test_empty_input(spark):
    assert remove_boilerplate_lines(make_documents(spark, [])).count() == 0


def test_sample_data_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        reports.line_dedup(spark, sample_dir).toArrow(),
        run_sql(LINE_DEDUP_SQL, sample_dir),
    )
