"""File-based jobs: inputs staged here as the files they read, outputs read back in file order."""

from __future__ import annotations

import glob
import os
import tempfile

from conftest import sf_dir
from pyspark.sql import functions as F

from orebody.plans import articles
from orebody.session import table


def _stage_csv(df, path, sep=","):
    (
        df.coalesce(1)
        .write.option("header", True)
        .option("sep", sep)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return path


def _lines(folder: str) -> list[str]:
    out = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(part, encoding="utf-8") as fh:
            out.extend(fh.read().splitlines())
    return out


def test_article_report_job_writes_sorted_reports(spark):
    root = tempfile.mkdtemp(prefix="orebody-article-job-")
    src = _stage_csv(table(spark, sf_dir("sf0.01"), "articles"), os.path.join(root, "in"))
    summary = {r.report: r.lines for r in articles.article_report_job(spark, src, os.path.join(root, "out")).collect()}
    counts = _lines(os.path.join(root, "out", "title_word_counts"))
    assert len(counts) == summary["title_word_counts"]
    numbers = [int(line.rsplit(" ", 1)[1]) for line in counts]
    assert numbers == sorted(numbers, reverse=True)
    shares = _lines(os.path.join(root, "out", "day_share"))
    assert len(shares) == summary["day_share"]
    assert all(line.endswith("%") and "." in line for line in shares)
    assert [line.split(" ")[0] for line in shares] == sorted(line.split(" ")[0] for line in shares)


def test_news_report_job_writes_square_matrices(spark):
    from orebody.plans import news

    root = tempfile.mkdtemp(prefix="orebody-news-job-")
    raw = table(spark, sf_dir("sf0.01"), "news_items")
    src = _stage_csv(raw.select(*[F.col(c).cast("string").alias(c) for c in raw.columns]), os.path.join(root, "news"))
    slots = os.path.join(root, "slots")
    table(spark, sf_dir("sf0.01"), "popularity_slots").write.option("header", True).partitionBy(
        "platform", "topic"
    ).csv(slots)
    rows = {r.report: r.rows for r in news.news_report_job(spark, src, slots, os.path.join(root, "out")).collect()}
    assert len(rows) == 21
    matrices = [name for name in rows if name.startswith("co_occ_mat_")]
    assert len(matrices) == 8
    for name in matrices:
        lines = _lines(os.path.join(root, "out", name))
        header = lines[0].split(",")
        assert header[0] == "word1_word2"
        assert len(lines) - 1 == rows[name] == len(header) - 1
        assert [line.split(",")[0] for line in lines[1:]] == header[1:]
        assert all(len(line.split(",")) == len(header) for line in lines[1:])
    assert set(os.listdir(os.path.join(root, "out"))) == set(rows)
    counts = _lines(os.path.join(root, "out", "Title_word_count_all"))
    assert counts[0] == "word,word_count" and len(counts) - 1 == rows["Title_word_count_all"]
