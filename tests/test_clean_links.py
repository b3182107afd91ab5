"""The clean link table holds every link once, however often the job runs."""
from linkgroups.jobs.link_feed import dedupe_links


def test_second_run_adds_nothing(spark, data_root, scratch):
    tables = f"{data_root}/sf0.001"
    first = dedupe_links(spark, tables, clean_dir=f"{scratch}/clean").count()
    again = dedupe_links(spark, tables, clean_dir=f"{scratch}/clean")
    assert again.count() == first == again.select("link_id").distinct().count()
