import pytest

from spendmart.cli import main
from spendmart.warehouse.schema import FACT_ORDER_LINES


@pytest.fixture
def run(spark, capsys):
    """Provide a function that runs a CLI command, with keyword arguments as options, and returns its stdout."""

    def run_command(*args: str, status: int = 0, **options) -> str:
        flags = [
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        ]
        assert main([*args, *flags], spark) == status
        return capsys.readouterr().out

    return run_command


def test_exit_status_reflects_findings_of_fail_on_check(
    run, odd_dir, odd_warehouse, tmp_path
):
    path_options = {
        "source": odd_dir,
        "warehouse": odd_warehouse.folder,
        "output": tmp_path,
    }
    assert "reconciliation: 0 findings" in run(
        "check", **path_options, fail_on="reconciliation"
    )
    run("check", **path_options, fail_on="required_values", status=1)
