"""Tests for run log compaction and scalability under frequent appends."""

from pathlib import Path

from shelfmark.sources import filesystem
from shelfmark.sources.outputs import Outputs
from shelfmark.sources.run_log import FAN_IN, RunLog, count_segments_to_merge
from tests.support import (
    assert_same_rows,
    dying_at_seal,
    frame,
    to_sorted_rows,
    make_page_log_row,
)


def append(spark, log: RunLog, page: int) -> None:
    log.append(
        frame(spark, "page_log", [make_page_log_row(0, page, "Done")]),
        ["page"],
        few=True,
    )


def test_compaction_bounds_segment_count_and_write_amplification():
    segment_sizes, rewritten_rows = [], 0
    for append_count in range(1, FAN_IN**5 + 1):
        segment_sizes.append(1)
        if num_to_merge := count_segments_to_merge(append_count):
            segment_sizes[-num_to_merge - 1 :] = [
                sum(segment_sizes[-num_to_merge - 1 :])
            ]
            rewritten_rows += segment_sizes[-1]
        assert sum(segment_sizes) == append_count and len(segment_sizes) < 5 * FAN_IN
    assert len(segment_sizes) == 1 and rewritten_rows <= 5 * append_count


def test_compaction_and_failed_commit_do_not_lose_or_duplicate_rows(spark, out_dir):
    log = RunLog(Outputs(spark, out_dir), "page_log", fan_in=2)
    log.continuing(frame(spark, "page_log", [make_page_log_row(40, 0, "Done")]))
    for page in (1, 2):
        append(spark, log, page)
    assert_same_rows(
        log.read(), spark.read.parquet(f"{out_dir}/page_log").drop("version")
    )
    with dying_at_seal("page_log", 1):
        append(spark, log, 99)
    for page in (3, 4):
        append(spark, log, page)
    assert to_sorted_rows(log.read(), "seq", "page") == [
        (40 + page, page) for page in range(5)
    ]
    assert len({Path(file).parent for file in log.read().inputFiles()}) == 2


def test_filesystem_calls_per_append_do_not_grow_with_log_size(
    spark, tmp_path, monkeypatch
):
    def count_filesystem_calls(num_versions: int) -> int:
        # Stub the earlier appends without data files, so the next append fails if it tries to read their rows.
        root = tmp_path / str(num_versions)
        for version in range(1, num_versions + 1):
            state = f'{{"appends": {version}, "segments": ["version={version}/gone"], "seq": {version}, "run_id": 1}}'
            (root / f"page_log/version={version}").mkdir(parents=True)
            (root / f"page_log/version={version}/_state.json").write_text(state)
        calls.clear()
        append(spark, RunLog(Outputs(spark, str(root)), "page_log"), 1)
        assert to_sorted_rows(
            spark.read.parquet(f"{root}/page_log/version={num_versions + 1}"), "seq"
        ) == [(num_versions + 1,)]
        return len(calls)

    calls, original_resolve = [], filesystem._resolve
    monkeypatch.setattr(
        filesystem,
        "_resolve",
        lambda *args: calls.append(args) or original_resolve(*args),
    )
    assert count_filesystem_calls(1_000) == count_filesystem_calls(1) < 10
