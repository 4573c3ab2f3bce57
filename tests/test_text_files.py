"""Round trips through text files: bad lines are quarantined, good ones read back exactly."""

from __future__ import annotations

from tessera.operators import cleaning
from tessera.plans import import_jobs
from tessera.sources import text_files


def write_lines(folder, name, lines):
    path = folder / name
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")
    return str(path)


def test_adjacency_lines(spark, tmp_path):
    # Made-up lines, one without a tab and one with a bad id.
    path = write_lines(tmp_path, "adj.txt", ["1\t2,3,4", "2\t1,3", "no tab here", "x\t1", "3\t"])
    checked = text_files.read_adjacency(spark, path)
    clean = cleaning.parse_friend_lists(checked.valid).valid
    assert {r.user_id: r.friends for r in clean.collect()} == {1: [2, 3, 4], 2: [1, 3], 3: []}
    assert sorted(r.value for r in checked.rejects.collect()) == ["no tab here", "x\t1"]


def test_double_colon_lines(spark, tmp_path):
    path = write_lines(tmp_path, "biz.txt", ["b1::addr::", "b1::::cats", "b2::1 Elm St, Troy, NY::Bars"])
    checked = text_files.read_businesses(spark, path)
    assert sorted(tuple(r) for r in checked.valid.collect()) == [
        ("b1", "", "cats"), ("b2", "1 Elm St, Troy, NY", "Bars")]
    assert [r.value for r in checked.rejects.collect()] == ["b1::addr::"]
    reviews = text_files.read_reviews(spark, write_lines(tmp_path, "rev.txt",
                                                         ["r1::u1::b1::4.0", "r2::u1::b1::many"]))
    valid = cleaning.clean_reviews(reviews.valid)
    assert [(r.review_id, r.stars) for r in valid.valid.collect()] == [("r1", 4.0)]
    ratings = text_files.read_ratings(spark, write_lines(tmp_path, "rat.txt",
                                                         ["1::20::4::0", "1::21::3.5", "2::x::1::0"]))
    assert [tuple(r) for r in ratings.valid.collect()] == [(1, 20, 4.0)]
    assert ratings.rejects.count() == 2


def test_profiles_and_pixels(spark, tmp_path):
    path = write_lines(tmp_path, "users.txt", ["1,Ada,Lee,1 Elm St,Troy,NY,12180,US,ada1,1/2/1990",
                                               "x,Bo,Day,,,,,,,", "2,Cy,Fox"])
    profiles = text_files.read_user_profiles(spark, path)
    assert sorted(r.value for r in profiles.rejects.collect()) == ["2,Cy,Fox", "x,Bo,Day,,,,,,,"]
    row = profiles.valid.first()
    assert (row.user_id, row.city, row.dob) == (1, "Troy", "1/2/1990")
    header = "label," + ",".join(f"pixel{i}" for i in range(4))
    pix = write_lines(tmp_path, "train.csv", [header, "3,0,1,2,3", "7,4,5,6,7"])
    rows = text_files.read_pixel_csv(spark, pix, n_pixels=4).orderBy("image_id").collect()
    assert [(r.image_id, r.label, r.pixels) for r in rows] == [
        (1, 3, [0.0, 1.0, 2.0, 3.0]), (2, 7, [4.0, 5.0, 6.0, 7.0])]


def test_article_pages_json_round_trip(spark, tmp_path):
    import os

    from tessera.sources import articles

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    pages = spark.read.parquet(os.path.join(folder, "article_pages.parquet"))
    out = str(tmp_path / "pages")
    pages.write.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(out)
    again = articles.read_article_pages_json(spark, out, one_page_per_file=False)
    first = sorted(tuple(r) for r in articles.parse_article_pages(pages).valid.collect())
    second = sorted(tuple(r) for r in articles.parse_article_pages(again).valid.collect())
    assert first == second and len(first) > 0


def test_images_keep_their_place_in_the_files(spark, tmp_path):
    # Made-up lines: short, blank, out of range, without a label; small splits cut the files up.
    files = [["1,0,1,2", "2,3,4", "", "3,5,6,255.5", ",1,1,1", "4,7.5,8,9"], ["x,1,1,1", "5,0,0,255"], []]
    for labeled in (True, False):
        folder = tmp_path / str(labeled)
        folder.mkdir()
        for i, lines in enumerate(files):
            rows = lines if labeled else [line.split(",", 1)[-1] for line in lines]
            write_lines(folder, f"part-{i}.csv", ["label,a,b,c" if labeled else "a,b,c", *rows])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16")
    try:
        rows = import_jobs.import_pixel_files(spark, str(tmp_path / "True"), str(tmp_path / "False"),
                                              str(tmp_path / "tables"), n_pixels=3).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(tuple(r) for r in rows if r.source == "digit_train") == [
        ("digit_train", 1, 1, [0.0, 1.0, 2.0]), ("digit_train", 6, 4, [7.5, 8.0, 9.0]),
        ("digit_train", 8, 5, [0.0, 0.0, 255.0])]
    assert sorted(r.image_no for r in rows if r.source == "digit_test") == [1, 5, 6, 7, 8]
    rejects = spark.read.parquet(str(tmp_path / "tables" / "digit_train.parquet")).where("outcome = 'rejected'")
    assert sorted((r.image_id, r.line) for r in rejects.collect()) == [
        (2, "2,3,4"), (3, ""), (4, "3,5,6,255.5"), (5, ",1,1,1"), (7, "x,1,1,1")]
