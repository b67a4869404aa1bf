from starloom.plans.scrapes import host_superhost_changes, merge_scrapes

COLUMNS = "id BIGINT, scrape_id BIGINT, host_id BIGINT, host_is_superhost STRING, price STRING"
# Made up for the test: listing 2 misses the second scrape and returns, listing 3 is withdrawn.
ROWS = [
    (1, 10, 7, "f", "$1,000.00"), (2, 10, 7, "t", "$20.00"), (3, 10, 8, "t", "NA"),
    (1, 11, 7, "f", "$900.00"), (3, 11, 8, "NA", "$5.00"),
    (1, 12, 9, "t", None), (2, 12, 7, "t", "$25.00"),
]


def test_returning_and_withdrawn_listings(spark, scratch_dir):
    history, out = spark.createDataFrame(ROWS, COLUMNS), f"{scratch_dir}/scrapes"
    expected = [(1, 9, None, 10, 12, True), (2, 7, 25, 10, 12, True), (3, 8, 5, 10, 11, False)]
    assert sorted(map(tuple, merge_scrapes(spark, history, out).collect())) == expected
    replayed = merge_scrapes(spark, history.where("scrape_id = 11"), out)
    assert sorted(map(tuple, replayed.collect())) == expected


def test_flag_of_the_greatest_listing_decides(spark):
    history = spark.createDataFrame(ROWS, COLUMNS)
    changes = host_superhost_changes(history.where("scrape_id < 12"), history.where("scrape_id = 12"))
    assert sorted(map(tuple, changes.collect())) == [(7, 11, 10, False), (7, 12, 11, True)]
