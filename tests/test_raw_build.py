"""The build from raw line files, and labels kept per scorer; all lines are made up for the tests."""

import os

import pytest

from ludica.plans import build, sentiment
from tests.oracle import rows_of_spark


class Counting:
    """Gives every text the same label and notes each text that it is asked about."""

    def __init__(self, label, folder):
        self.label, self.folder = label, folder

    def __call__(self):
        def score(texts):
            for text in texts:
                open(os.path.join(self.folder, str(abs(hash(text)))), "a").write("x")
            return [[float(n == self.label) for n in range(3)] for _ in texts]

        return score


def asked(folder):
    return sorted(len(open(os.path.join(folder, name)).read()) for name in os.listdir(folder))


def write(path, lines):
    with open(path, "w", encoding="utf-8") as file:
        file.writelines(line + "\n" for line in lines)


@pytest.fixture()
def files(scratch):
    names = [os.path.join(scratch, name) for name in ("catalog.json", "reviews.txt", "libraries.txt")]
    # Every id has many lines; only the first one says so.
    write(names[0], [f'{{"id": "{n % 9}", "app_name": "{"first" if n < 9 else "later"} {n % 9}", "release_date": "201{n % 9}-01-02", '
                     f'"genres": {"NaN" if n % 9 == 4 else '["RPG", "Action"]'}}}' for n in range(900)])
    write(names[1], [repr({"user_id": f"u{n}", "user_url": "x", "reviews": [
        {"item_id": str(n % 3), "review": f"text {n % 5}", "recommend": True, "posted": "Posted May 1, 2012."}]}) for n in range(20)])
    write(names[2], [repr({"user_id": f"u{n}", "items_count": 1, "items": [
        {"item_id": str(n % 3), "playtime_forever": 100 * (n % 3 + 1), "playtime_2weeks": 0}]}) for n in range(20)])
    return names


def test_first_lines_count_however_files_are_split(spark, files, scratch):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in ("2000", before):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            got = build.build_from_raw_files(spark, *files, f"{scratch}/w{size}", sentiment.letter_count_scorer).orderBy("item_id").collect()
            assert [r.item_name for r in got] == [f"first {n}" for n in range(9)]
            assert [r.year_release for r in got] == list(range(2010, 2019))
            assert got[4].genres == [] and got[0].genres == ["Action", "RPG"]
            # None of the letters that count is in "text 1": a tie, which the lowest class wins.
            assert got[5].norm_average_playtime is None and (got[2].overall_review_sentiment, got[2].norm_average_playtime) == (0, 1)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


@pytest.mark.parametrize("line", ["", "[1]", '{"id": "1"'])
def test_malformed_catalogue_lines_fail_the_build(spark, files, scratch, line):
    with open(files[0], "a") as file:
        file.write(line + "\n")
    with pytest.raises(Exception):
        build.build_from_raw_files(spark, *files, f"{scratch}/w", sentiment.letter_count_scorer)


def test_labels_belong_to_a_scorer(spark, files, scratch):
    good, bad = f"{scratch}/good", f"{scratch}/bad"
    os.makedirs(good), os.makedirs(bad)

    def run(scorer):
        got = build.build_from_raw_files(spark, *files, f"{scratch}/w", scorer).collect()
        return {r.item_id: r.overall_review_sentiment for r in got if r.overall_review_sentiment is not None}

    assert run(Counting(2, good)) == {0: 1.0, 1: 1.0, 2: 1.0} and asked(good) == [1] * 5  # each text once
    tables = [rows_of_spark(spark.read.parquet(f"{scratch}/w/{n}")) for n in build.FINAL_TABLES]
    assert run(Counting(0, bad)) == {0: 0.0, 1: 0.0, 2: 0.0} and asked(bad) == [1] * 5
    # Back to the first scorer with one more text: the others are known.
    with open(files[1], "a") as file:
        file.write(repr({"user_id": "v", "reviews": [{"item_id": "0", "review": "new", "recommend": None, "posted": None}]}) + "\n")
    assert run(Counting(2, good)) == {0: 1.0, 1: 1.0, 2: 1.0} and asked(good) == [1] * 6
    again = [rows_of_spark(spark.read.parquet(f"{scratch}/w/{n}")) for n in build.FINAL_TABLES]
    assert again[:3] == tables[:3] and len(again[3]) == len(tables[3]) + 1


def test_stored_labels_equal_direct_ones(spark, scratch):
    rows = [(f"u{n}", n, True, text, 2016) for n, text in enumerate(["aa", "io", None, "", "BOOM", "x" * 139 + "oaaa", "aa"] * 3)]
    flat = spark.createDataFrame(rows, "user_id string, item_id long, recommend boolean, review string, year_review int")
    want = rows_of_spark(sentiment.label_sentiment(flat, sentiment.letter_count_scorer))
    for _ in range(2):
        assert rows_of_spark(sentiment.label_from_store(flat, sentiment.letter_count_scorer, scratch)) == want
