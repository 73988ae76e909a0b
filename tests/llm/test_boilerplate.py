"""Test boilerplate removal against line counts computed in plain Python."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from skerry.llm.boilerplate import (
    extract_host,
    remove_boilerplate,
    extract_visible_text,
)
from skerry.llm.jobs import pages_without_boilerplate
from skerry.llm.tables import read_table
from tests.llm.corpus import documents, with_conflicting_columns
from tests.support import assert_rows

PAGE_SCHEMA = "id INT, host STRING, text STRING"


@pytest.mark.parametrize("large", [False, True])
def test_removes_only_lines_repeated_within_same_host(spark, request, large):
    if large:
        request.getfixturevalue("nothing_fits_broadcast")
    cases = [
        ("shop", "Menu\none\n\n Menu \nhalf", "one\n\nhalf", 5, 2),
        ("shop", "Menu\ntwo\n\nhalf", "two\n\nhalf", 4, 1),
        ("shop", "Menu\n\nhalf", "\nhalf", 3, 1),
        ("shop", "Menu\n", "", 2, 1),
        ("shop", None, None, 0, 0),
        ("shop", "", "", 0, 0),
        ("blog", "Menu\nMenu\nMenu", "Menu\nMenu\nMenu", 3, 0),
        ("blog", "Menu", "Menu", 1, 0),
        *[(None, "Menu", "Menu", 1, 0)] * 4,
        *[("mirror", "again", "", 1, 1)] * 3,
    ]
    pages_df = with_conflicting_columns(
        documents(spark, [(n, *case[:2]) for n, case in enumerate(cases)], PAGE_SCHEMA)
    )
    cleaned_df = remove_boilerplate(
        pages_df.withColumn("lines", F.lit("mine")), max_ratio=0.5
    )
    assert cleaned_df.columns == [*pages_df.columns, "lines", "dropped_lines"]
    actual_df = cleaned_df.select("id", "text", "lines", "dropped_lines", "template")
    assert_rows(
        actual_df, [(n, *case[2:], "my template") for n, case in enumerate(cases)]
    )


def test_extracts_host_and_visible_text(spark):
    host_by_url = {
        "HTTP://u:p@Ex.Org.:80/a?b//c": "ex.org",
        "//cdn.example/x": "cdn.example",
        "no url": None,
        "": None,
    }
    assert [
        spark.range(1).select(extract_host(F.lit(url))).first()[0]
        for url in host_by_url
    ] == list(host_by_url.values())
    html = '<title>t</title><script>a="</p>"</script>'
    html += (
        '<UL><li><a href="/">Home</a><li>1 < 2<!-- x --></ul><p>a <b>b</b><br>c<style>'
    )
    assert (
        spark.range(1).select(extract_visible_text(F.lit(html))).first()[0]
        == "Home\n1 < 2\na b\nc"
    )


def test_job_matches_python_reference(spark, corpus):
    pages = (
        read_table(spark, corpus, "pages")
        .select("page_id", extract_host("url"), extract_visible_text("html"))
        .collect()
    )
    page_counts = Counter(host for _, host, _ in pages)
    line_counts = Counter(
        (host, line)
        for _, host, text in pages
        for line in set(map(str.strip, (text or "").split("\n")))
    )

    def should_keep_line(host: str | None, line: str) -> bool:
        return (
            not host
            or not line
            or line_counts[host, line] < 3
            or line_counts[host, line] / page_counts[host] <= 0.12
        )

    expected = [
        (
            page_id,
            text
            and "\n".join(
                line
                for line in text.split("\n")
                if should_keep_line(host, line.strip())
            ),
        )
        for page_id, host, text in pages
    ]
    assert_rows(
        pages_without_boilerplate(spark, corpus, max_ratio=0.12).select(
            "page_id", "text"
        ),
        expected,
    )


def test_removes_boilerplate_from_sample_pages_within_expected_ratio(
    spark, large_sample
):
    total_lines, dropped_lines = (
        pages_without_boilerplate(spark, large_sample)
        .agg(F.sum("lines"), F.sum("dropped_lines"))
        .first()
    )
    assert 0.05 < dropped_lines / total_lines < 0.6
