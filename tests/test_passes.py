"""The number of tasks in a fit's pass over its rows."""

from types import SimpleNamespace

from lapsewise.ml.binning import tasks_per_pass


def test_a_pass_takes_whole_waves_of_tasks_with_bounded_rows():
    cluster = SimpleNamespace(sparkContext=SimpleNamespace(defaultParallelism=12))
    sizes = 0, 60_000, 800_000, 5_000_000, 7_000_000
    assert [tasks_per_pass(cluster, size) for size in sizes] == [1, 2, 12, 12, 24]
