import shlex

import pytest

from tests.shops import make_article, parse_date, write_csv
from tillroll import cli
from tillroll.plans.training_run import RunSettings
from tillroll.sources.tables import Table
from tillroll.streaming.runner import Pace


def test_single_table_job_writes_result_under_job_name(
    spark, odd_dir, tmp_path, capsys
):
    cli.main(["customer_concentration", "--input", odd_dir, "--output", str(tmp_path)])
    assert Table(spark, f"{tmp_path}/customer_concentration").read().count() == 1
    assert "n_top_buyers" in capsys.readouterr().out


def test_multi_table_job_writes_tables_to_output_dir(spark, odd_dir, tmp_path):
    cli.main(["article_report", "--input", odd_dir, "--output", str(tmp_path)])
    assert {path.name for path in (tmp_path / "article_report").iterdir()} == {
        "shares",
        "columns",
        "index_hierarchy",
    }


def parse_job_arguments(command):
    return cli.job_arguments(cli.build_parser().parse_args(shlex.split(command)))


def test_parses_flags_into_job_arguments():
    assert parse_job_arguments(
        "train_and_evaluate --input in --model bagging --sample --seed 3 --cutoff 2024-05-01"
    ) == {
        "data_dir": "in",
        "output_dir": None,
        "model": "bagging",
        "settings": RunSettings(sample=True, seed=3, cutoff=parse_date("2024-05-01")),
    }
    assert parse_job_arguments("sample_purchases --input in --output out --seed 3") == {
        "data_dir": "in",
        "seed": 3,
    }
    assert parse_job_arguments("stream_daily_counts --input in --every '1 hour'")[
        "pace"
    ] == Pace(interval="1 hour")
    assert parse_job_arguments("price_trend_bands --input in --articles 5 6")[
        "article_ids"
    ] == [5, 6]
    assert (
        parse_job_arguments("discount_ladder --input in --list-prices list.csv")[
            "list_prices"
        ]
        == "list.csv"
    )
    expected = {
        "data_dir": "in",
        "cutoff": parse_date("2024-05-01"),
        "pivots": "days.csv",
    }
    assert (
        parse_job_arguments(
            "history_profiles --input in --cutoff 2024-05-01 --pivots days.csv"
        )
        == expected
    )


def test_help_includes_job_descriptions():
    assert "80% of all purchases" in " ".join(cli.build_parser().format_help().split())


@pytest.mark.parametrize(
    "arguments",
    ["train_and_evaluate --model svm", "units_sold --seed 1", "no_such_job"],
)
def test_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit):
        cli.main([*arguments.split(), "--input", "in"])


def test_schema_mismatch_exits_with_clear_error(spark, tmp_path, capsys):
    spark.range(1).write.parquet(f"{tmp_path}/purchases.parquet")
    with pytest.raises(SystemExit):
        cli.main(["units_sold", "--input", str(tmp_path)])
    assert "purchases lacks the columns" in capsys.readouterr().err


def test_missing_source_exits_with_clear_error(spark, tmp_path, capsys):
    with pytest.raises(SystemExit):
        cli.main(["units_sold", "--input", str(tmp_path)])
    assert "purchases.parquet does not exist" in capsys.readouterr().err


@pytest.mark.parametrize("command", ["import_csv_sources"])
def test_unparseable_date_exits_with_clear_error(spark, tmp_path, capsys, command):
    csv_dir = write_csv(
        tmp_path,
        {"purchases": [("22/09/2020", "c", 1, 0.5, 1)], "articles": [make_article(1)]},
    )
    with pytest.raises(SystemExit):
        cli.main([*command.split(), "--input", csv_dir])
    assert "purchases has an unreadable t_dat: '22/09/2020'" in capsys.readouterr().err


@pytest.mark.parametrize(
    "record", [("2020-09-22", "c", 1, 0.5), ("2020-09-22", "c", 1, 0.5, 1, "more")]
)
def test_wrong_field_count_exits_with_clear_error_despite_column_pruning(
    spark, tmp_path, capsys, record
):
    with pytest.raises(SystemExit):
        cli.main(
            [
                "daily_purchase_counts",
                "--input",
                write_csv(tmp_path, {"purchases": [record]}),
            ]
        )
    assert (
        "purchases has a record without exactly 5 fields: '2020-09-22,c,1,0.5"
        in capsys.readouterr().err
    )
