"""Jobs and queries from the command line."""

import pytest

from clicktide import cli, jobs, plans
from tests.helpers import add_sequence_numbers


def places(stream):
    return [
        f"--{name}={getattr(stream, name)}"
        for name in ("source", "output", "checkpoint")
    ]


def test_a_stream_job_takes_its_places_and_parameters(spark, stream):
    stream.add(add_sequence_numbers([("a", "u", 1), ("a", "u", 7)]))
    cli.main(
        ["job", "count_in_windows", *places(stream), "--window-ms=5", "--end-of-input"]
    )
    windows = spark.read.parquet(str(stream.output / "windows")).drop("batch_id")
    assert sorted(windows.collect()) == [("a", 0, 5, 1), ("a", 5, 10, 1)]


def test_logic_is_named_by_its_import_path(spark, stream, capsys):
    stream.add(add_sequence_numbers([("a", "./x", 1), ("b", "./x", 2)]))
    logic = "--logic=clicktide.plans.keyed_logic:PAGE_CHANGES"
    cli.main(
        [
            "job",
            "process_clicks",
            *places(stream),
            logic,
            "--keys",
            "user_id",
            "--show=5",
        ]
    )
    assert capsys.readouterr().out.count("./x") == 2


def test_a_query_is_saved_to_a_folder(spark, small_tables, tmp_path):
    cli.main(
        [
            "query",
            "literal_url_watchlist",
            f"--data-dir={small_tables}",
            f"--save={tmp_path}/out",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/out").count() == 4


@pytest.mark.parametrize("kind, package", [("job", jobs), ("query", plans)])
def test_everything_that_can_be_run_is_listed_and_has_help(capsys, kind, package):
    parser = cli.build_parser()

    def help_for(*words):
        with pytest.raises(SystemExit):
            parser.parse_args([*words, "--help"])
        return capsys.readouterr().out

    listing = help_for(kind)
    for function in cli.discover_entry_points(package):
        assert function.__name__ in listing
        assert "--save" in help_for(kind, function.__name__)
