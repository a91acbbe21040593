import gzip
import random

from pyspark.sql import functions as F

from encore.llm import warc
from encore.llm.files import open_store

PAGES = [(1, "http://a/x y\n", "<p>é</p>"), (2, None, "<p>é</p>"), (5, "http://b", None), (6, "http://c", ""),
         (7, "http://d", "long " * 200_000), (8, "http://e", "WARC/1.1\r\n\r\n\x1f\x08"), (None, "http://f", "<p>é</p>")]


def written(spark, folder, rows):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("payload", F.lit(1))
    return warc.write_archives(warc.page_records(pages), folder)


def test_pages_come_back_from_ranges_of_any_length(spark, tmp_root):
    files = written(spark, f"{tmp_root}/a", PAGES)
    for size in (97, 4096, 1 << 25):
        found = {row.record_id: row for row in warc.read_archives(files, size).collect()}
        assert len(found) == len(PAGES)
        stored = {int(k.split(":")[2]): bytes(row.payload).decode() for k, row in found.items() if row.payload is not None}
        assert stored == {2: "<p>é</p>", 6: "", 7: "long " * 200_000, 8: PAGES[5][2]}
        assert {k: row.refers_to for k, row in found.items() if row.record_type == "revisit"} == {
            "urn:page:1": "urn:page:2", "urn:page:5": "urn:page:6", "urn:page:": "urn:page:2",
        }
        assert found["urn:page:1"].payload_digest == found["urn:page:2"].payload_digest == warc.digest("<p>é</p>".encode())
        assert found["urn:page:1"].payload_bytes == 9


def test_archives_are_gzip_files_that_a_listing_finds(spark, tmp_root):
    files = written(spark, f"{tmp_root}/b", PAGES)
    listed = warc.list_archives(spark, f"{tmp_root}/b/archives")
    assert listed.agg(F.sum("length")).first() == files.agg(F.sum("length")).first()
    store, path = open_store(files.first().path)
    with store.open_input_file(path) as source:
        assert gzip.decompress(source.read()).startswith(b"WARC/1.1\r\n")


def test_no_pages_give_no_archive(spark, tmp_root):
    assert warc.read_archives(written(spark, f"{tmp_root}/c", [])).count() == 0


def test_archives_are_read_about_once(spark, tmp_root):
    """Many small records; ranges may read a little of their neighbours."""
    draw = random.Random(1)
    rows = [(k, f"http://{k}", f"{k} {draw.getrandbits(8000):x}") for k in range(4000)]
    archive = written(spark, f"{tmp_root}/d", rows).orderBy(F.desc("length")).first()
    store, path = open_store(archive.path)

    class Counted:
        def __init__(self, file):
            self.file, self.seek, self.bytes = file, file.seek, 0

        def read(self, size):
            data = self.file.read(size)
            self.bytes += len(data)
            return data

    step, read, records = 1 << 18, 0, 0
    with store.open_input_file(path) as file:
        for low in range(0, archive.length, step):
            counted = Counted(file)
            source, high = warc.Forward(counted, step // 8 + 1), min(low + step, archive.length)
            at = warc._next_record(source, low, high)
            while at is not None:
                records += 1
                at = warc._next_record(source, warc._inflate(source, at)[1], high)
            read += counted.bytes
    assert records == archive.records
    assert read < 1.5 * archive.length
