import pytest

from trialtide.__main__ import main
from trialtide.catalog import discover_jobs


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(discover_jobs()) <= set(capsys.readouterr().out.split())


def test_options_are_passed_to_job(spark, sample_build, capsys):
    main(
        [
            "publication_risk_table",
            sample_build,
            "--days",
            "7",
            "--completed-by",
            "2000-01-01",
        ]
    )
    output_lines = capsys.readouterr().out.replace(" ", "").splitlines()
    assert "|any|7|0|0|0|" in output_lines


def test_writes_result_as_csv(spark, sample_build, tmp_path):
    main(["reporting_rate", sample_build, "--csv", str(tmp_path / "rate")])
    (file,) = (tmp_path / "rate").glob("*.csv")
    assert file.read_text().startswith("n_trials,n_results,")
