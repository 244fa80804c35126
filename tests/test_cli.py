"""Command-line interface tests."""

import os

import pytest

from hearthgrid import cli
from hearthgrid.queries import discover_queries
from tests.builders import cell_id, module_name, report, stata_file, table
from tests.compare import assert_rows


def test_list_describes_every_query(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(discover_queries())
    assert all(line.endswith(".") for line in lines)


def test_query_save_writes_all_rows(spark, folder, tmp_path, capsys):
    cli.main(
        [
            "query",
            "poverty_headcount",
            "--inputs",
            folder,
            "--save",
            f"{tmp_path}/rates",
        ]
    )
    assert "rate_300" in capsys.readouterr().out
    expected_df = discover_queries()["poverty_headcount"](spark, folder)
    assert spark.read.parquet(f"{tmp_path}/rates").count() == expected_df.count()


def test_keep_existing_skips_published_outputs(spark, folder, tmp_path, capsys):
    command = ["weather", "--inputs", folder, "--to", f"{tmp_path}/a", f"{tmp_path}/b"]
    cli.main(command)
    assert "written" in capsys.readouterr().out
    cli.main([*command, "--keep-existing"])
    assert "written" not in capsys.readouterr().out


def test_prepares_households_from_stata_files_and_csv_catalog(spark, tmp_path):
    household = {"code": ["AAA"], "year": [2020], "hhid": ["007"]}
    person = household | {
        "survname": ["HBS"],
        "weight_p": [2.0],
        "urban": [1],
        "boat": ["1"],
    }
    # Listed in delivery order. The last person module is intentionally truncated.
    modules = [
        ("ALL", stata_file(person | {"welfare": [1.0]})),
        ("ALL", stata_file(person | {"welfare": [4380.0]})),
        ("ALL", stata_file(person)[:99]),
        ("SPAT", stata_file(household | {"int_month": [5], "NAM_1": ["North"]})),
        ("H3", stata_file(household | {"loc_id": [1], "h3_7": [cell_id(1)]})),
    ]
    for index, (module, content) in enumerate(modules):
        path = tmp_path / "inbox" / str(9 - index) / module_name(module)
        path.parent.mkdir(parents=True)
        path.write_bytes(content)
        os.utime(path, (index, index))
    for name, rows in {"price_factors": [{}], "published_rates": []}.items():
        table(spark, name, rows).write.parquet(f"{tmp_path}/tables/{name}.parquet")
    header = "name,label,type,unit_hh,unit_ind,unit_firm,outcome,weather,interact,hh,ind,firm,area"
    types = {"boat": "logical", "welf_ppp_2021": "numeric", "NAM_1": "character"}
    lines = [
        f'{name},"a, b",{data_type},1,1,0,{",0" * 8}'
        for name, data_type in types.items()
    ]
    (tmp_path / "catalog.csv").write_text(
        "\r\n".join([f"{header},fe,weight", *lines]), "utf-8-sig"
    )

    common_args = [
        "--inputs",
        f"{tmp_path}/tables",
        "--catalog",
        f"{tmp_path}/catalog.csv",
    ]
    cli.main(["tables", "--inbox", f"{tmp_path}/inbox", *common_args])
    cli.main(["surveys", "--output", f"{tmp_path}/prepared", *common_args])
    households_df = spark.read.parquet(f"{tmp_path}/prepared/hh")
    assert_rows(households_df, [("AAA", 2020, "007", 1, 3.0, "North", "AAA_2020_hh")])


def test_stream_processes_available_data_and_terminates(spark, tmp_path, capsys):
    reports_df = table(
        spark, "weather_daily", [report(day, tx=41.5) for day in (1, 2, 3)]
    )
    reports_df.write.parquet(f"{tmp_path}/inbox")
    cli.main(
        ["watch-heat", "--inbox", f"{tmp_path}/inbox", "--output", f"{tmp_path}/job"]
    )
    assert "41.5" in capsys.readouterr().out


def test_rejects_unknown_query():
    with pytest.raises(SystemExit):
        cli.main(["query", "no_such_query", "--inputs", "."])
