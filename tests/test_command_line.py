"""End-to-end tests for the command-line interface."""

from pathlib import Path

import pytest

from lapsewise.cli import COMMANDS, main
from lapsewise.jobs.feature_tables import read_design_matrix
from lapsewise.jobs.ingest import read_id_map
from lapsewise.plans.models_sql import UNCLUSTERED_DESIGN_MATRIX
from lapsewise.plans.quality_sql import LATE_ONLY_MEMBERS
from tests.comparing import assert_matches_sql

pytestmark = pytest.mark.usefixtures("spark")


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([command, "--help"])
    assert f"lapsewise {command}" in capsys.readouterr().out


def test_query_command_saves_result_as_parquet(spark, small_dir, tmp_path):
    main(
        ["query", "late_only_members", small_dir, "--save-to", str(tmp_path / "result")]
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "result")), LATE_ONLY_MEMBERS, small_dir
    )
