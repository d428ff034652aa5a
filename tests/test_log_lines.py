"""Tests for reading directories of log shards. Both the valid and the malformed lines are synthetic."""

import logging
from datetime import date

from lapsewise.sources.log_lines import (
    read_quarantine,
    read_raw_shards,
    read_usage_logs,
)
from tests.comparing import assert_rows_equal

HEADER = "msno,date,num_25,num_50,num_75,num_985,num_100,num_unq,total_secs"
DAY = date(2016, 2, 29)

VALID_LINES = {
    "a,20160229,1,2,3,4,5,6,7.5": ("a", DAY, 1, 2, 3, 4, 5, 6, 7.5),
    ' "b ,20160229,0,0,0,0,65535,000000000007,': (
        ' "b ',
        DAY,
        0,
        0,
        0,
        0,
        65535,
        7,
        None,
    ),
    "MSNO,20160229,1,1,1,1,1,1,-9.223372036854776e+15": (
        "MSNO",
        DAY,
        1,
        1,
        1,
        1,
        1,
        1,
        -9.223372036854776e15,
    ),
    "c,20160229,1,1,1,1,1,1,+.5": ("c", DAY, 1, 1, 1, 1, 1, 1, 0.5),
}
MALFORMED_LINES = [
    " ",
    "a,20160229,1,2,3",
    "a,20160229,1,2,3,4,5,6,7.5,",
    ",".join(["a,20160229,1,2,3,4,5,6,7.5"] * 2000),
    ",20160229,1,2,3,4,5,6,7.5",
    *(
        f"a,{day},1,2,3,4,5,6,7.5"
        for day in ("20150229", "2016-02-29", "", " 20160229")
    ),
    *(
        f"a,20160229,{count},2,3,4,5,6,7.5"
        for count in ("-3", "+3", "65536", "99999999999", "１２", "", "1.0", "1 ")
    ),
    *(
        f"a,20160229,1,2,3,4,5,6,{secs}"
        for secs in ("NaN", "Infinity", "1e999", "7d", "0x1p3", " 7", ".", "7\u2028")
    ),
]


def write_files(root, files):
    for name, lines in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text("\n".join(lines), encoding="utf-8")
    return str(root)


def test_parses_valid_lines_quarantines_malformed_and_skips_other_input(
    spark, tmp_path
):
    shards = {
        "drop/user_logs0.csv": [HEADER, *MALFORMED_LINES, "", *VALID_LINES, HEADER],
        "drop [2]+%/user_logs 1.csv": [*VALID_LINES, *VALID_LINES],
    }
    ignored_files = {
        f"drop/{name}": list(VALID_LINES)
        for name in ("user_logs.csv", ".DS_Store", "new_logs.csv", "add_logs.csv")
    }
    root = write_files(
        tmp_path / "in",
        {**shards, **ignored_files, "drop/NEW_logs.csv/part-0": VALID_LINES},
    )
    output_dir = str(tmp_path / "out")
    sources = [
        ("drop", "user_logs0.csv"),
        *[("drop [2]+%", "user_logs 1.csv")] * 2,
        ("drop", "NEW_logs.csv"),
    ]
    assert_rows_equal(
        read_raw_shards(spark, root, output_dir),
        [(*source, *row) for source in sources for row in VALID_LINES.values()],
    )
    assert_rows_equal(
        read_quarantine(spark, output_dir),
        [("drop", "user_logs0.csv", line) for line in MALFORMED_LINES],
    )


def test_rekeyed_logs_are_selected_by_filename_prefix(spark, tmp_path, caplog):
    lines = [
        "date,num_25",
        "",
        *(
            f"20160229,1,2,3,4,5,6,,{new_id}"
            for new_id in ("9" * 18, "1" * 19, "-1", "")
        ),
    ]
    root = write_files(
        tmp_path,
        {
            "a/new_0.csv": lines,
            "b/new_1.csv": lines,
            "b/New_2.csv": lines,
            "b/add_0.csv": lines,
        },
    )
    with caplog.at_level(logging.INFO, "lapsewise"):
        assert_rows_equal(
            read_usage_logs(spark, root),
            [(DAY, 1, 2, 3, 4, 5, 6, None, 10**18 - 1)] * 2,
        )
    assert "6 bad lines" in caplog.text
    assert read_usage_logs(spark, root, prefix="add_").count() == 1


def test_directory_without_shards_returns_empty_dataframe(spark, tmp_path):
    root = write_files(tmp_path / "in", {"drop/user_logs.csv": VALID_LINES})
    assert read_raw_shards(spark, root, str(tmp_path / "out")).collect() == []
    assert read_usage_logs(spark, root).collect() == []
