"""End-to-end CLI tests, from saved search responses to recommendations. All messages are synthetic."""

from pathlib import Path

import pytest

from tagcue.catalogue import get_all_jobs
from tagcue.cli import main
from tagcue.sources.folders import Folder
from tagcue.sources.pair_files import pair_file_versions, read_lines
from tests.expected import assert_job_result
from tests.odd_rows import FIRST_ID, live_message, page, page_message, write_tables
from tests.support import rows_of


def tagcue(*args):
    main(list(map(str, args)))


def files(folder, **contents):
    folder.mkdir(exist_ok=True)
    for name, text in contents.items():
        (folder / name).write_text(text)
    return folder


def test_collect_train_ask_and_serve(spark, tmp_path, capsys):
    base = tmp_path / "base"
    response = page(
        page_message(1, "flour", ["Dough"]), page_message(2, "keeper", ["Goal"])
    )
    tagcue("collect", files(tmp_path / "pages", first=response, second="<html>"), base)
    tagcue("train", base)
    capsys.readouterr()
    tagcue("ask", base, "Flour please")
    assert capsys.readouterr().out == "Flour please\tdough\t2.772589\n"

    feed_dir = files(base / "feed", early=f"not json\n{live_message(7, 'Keeper!')}\n")
    tagcue("serve", base)
    files(feed_dir, late=live_message(8, "flour"))
    tagcue("serve", base, "--weights", "word=2")
    recommendations = spark.read.parquet(
        str(base / "serving/version=1/recommendations")
    )
    assert rows_of(recommendations.select("tag", "score", "model_version")) == [
        ("dough", 5.545178, 1),
        ("goal", 2.772589, 1),
    ]

    tagcue("serve", base, "--feed", feed_dir, "--reports", "--track", "keeper")
    reports = spark.read.parquet(str(base / "reports/version=1/reports"))
    assert rows_of(reports.select("words", "recommended")) == [("keeper", "goal")]


def test_collect_supports_overwrite_append_and_message_limit(spark, tmp_path):
    def collect_and_count_tags(*options):
        tagcue("collect", pages_dir, base.path, *options)
        return read_lines(pair_file_versions(base).current(), ["tag"]).count()

    base = Folder(spark, str(tmp_path / "base"))
    pages_dir = files(
        tmp_path / "pages",
        **{f"page{i}": page(page_message(i, "hi")) for i in range(3)},
    )
    assert [
        collect_and_count_tags(),
        collect_and_count_tags("--append"),
        collect_and_count_tags("--max-messages", 1000),
    ] == [3, 6, 2]


def test_model_trained_from_plain_pair_files_can_be_exported_for_table_jobs(
    spark, tmp_path
):
    pairs_dir = files(
        tmp_path / "pairs",
        **{"user-ht.csv": "1,a\n2,b\n", "user-words.csv": "1,x\n2,y\n2,\n"},
    )
    data_dir = write_tables(tmp_path / "tables", word_queries=[(5, "y")])
    tagcue("train", tmp_path / "base", "--pairs", pairs_dir, "--max-interactions", 0)
    tagcue("export", tmp_path / "base", data_dir)
    tagcue("run", "recommend_for_text", data_dir, "--save", tmp_path / "result")
    assert rows_of(spark.read.parquet(str(tmp_path / "result"))) == [
        (5, "b", 2.772589, 1)
    ]


def test_runs_job_by_name(spark, tmp_path, odd_tables):
    tagcue(
        "run",
        "flatten_search_pages",
        odd_tables,
        "--out",
        tmp_path / "out",
        "--save",
        tmp_path / "result",
    )
    assert_job_result(
        "flatten_search_pages", spark.read.parquet(str(tmp_path / "result")), odd_tables
    )
    assert (tmp_path / "out/messages/version=1/unreadable_pages").is_dir()


def test_job_accepts_only_declared_parameters(spark, odd_tables, capsys):
    tagcue("run", "search_posts_by_keyword", odd_tables, "--set", "keyword=W600")
    assert f"|{FIRST_ID + 900}|   1| false|" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        tagcue(
            "run",
            "search_posts_by_keyword",
            odd_tables,
            "--set",
            "split=2024-03-25T00:00Z",
        )
    assert "no parameter split; it has keyword" in capsys.readouterr().err


def test_missing_input_exits_with_clear_error(spark, tmp_path, capsys):
    for command in (["ask", tmp_path, "pizza"], ["run", "trending_tags", tmp_path]):
        with pytest.raises(SystemExit):
            tagcue(*command)
    assert capsys.readouterr().err.splitlines() == [
        f"tagcue: nothing has been published in {tmp_path}/model",
        f"tagcue: there is no table at {tmp_path}/posts.parquet",
    ]


def test_every_job_is_listed_and_documented(capsys):
    tagcue("jobs")
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        get_all_jobs()
    )
    readme = (Path(__file__).parent.parent / "README.md").read_text()
    assert [name for name in get_all_jobs() if f"`{name}`" not in readme] == []
