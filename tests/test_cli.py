"""Test the CLI end to end, from input files to output tables."""

import pyarrow.parquet as pq
import pytest

from batchbook.cli import main
from tests.support import values


def test_list_and_run(spark, sample_dir, tmp_path, capsys):
    main(["list"])
    assert "voucher_number_gaps: The ranges" in capsys.readouterr().out
    main(["run", "voucher_number_gaps", sample_dir, "--save", str(tmp_path / "gaps")])
    assert pq.read_table(tmp_path / "gaps").num_rows > 0
