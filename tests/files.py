"""Reading published documents back in tests, and counting the tasks that reading takes."""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path


def ledger_file_lines(store, ledger_id: int) -> list[str]:
    """The lines of a ledger's current document, which is one file."""
    (file,) = Path(store.current_path(), "documents", f"ledger_id={ledger_id}").glob("part-*")
    return file.read_text(encoding="utf-8").removesuffix("\n").split("\n")


def most_tasks(spark, group: str, work: Callable[[], object]) -> int:
    """The number of tasks of the largest stage that ``work`` runs."""
    sc = spark.sparkContext
    sc.setJobGroup(group, group)
    try:
        work()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup(group) for s in tracker.getJobInfo(job).stageIds]
    return max(info.numTasks for s in stages if (info := tracker.getStageInfo(s)))
