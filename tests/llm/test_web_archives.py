import base64
import hashlib
import io

import pytest
import zstandard

from seclog.llm import corpus, web_archives

# Pages made up for the test.
PAGES = [(1, "http://a/1", "<p>same</p>", "x"), (7, "http://a/7", "<p>same</p>", "x"), (3, None, "<p>same</p>", "x"),
         (4, "http://a/ü b\r\nX: y", "größer " * 50_000, "x"), (5, "", None, "x"), (6, "u", "", "x"),
         (8, "http://a/8", "WARC/1.1\r\n\r\nContent-Length: 3\r\n\r\n", "x"), (9, "r", "twice", "x"), (9, "r", "twice", "x"),
         (None, "http://a/none", "<p>same</p>", "x")]


def expected(rows, least=0):
    rows = [(i, (html or "").encode()) for i, html in rows if i is not None]
    last = {}
    for i, html in rows:
        last[html] = max(i, last.get(html, i))
    out = []
    for i, html in rows:
        origin = last[html] if len(html) >= least and last[html] != i else None
        out.append((i, len(html), base64.b32encode(hashlib.sha1(html).digest()).decode(),
                    "revisit" if origin else "response", origin))
    return sorted(out, key=str)


def listed(df):
    return sorted(map(tuple, df.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect()), key=str)


@pytest.mark.parametrize("least", [0, 1, 100])
def test_round_trip(spark, tmp_path, least):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string, digest string")
    web_archives.write_archives(pages, f"{tmp_path}/w", least)
    back = web_archives.read_archives(spark, f"{tmp_path}/w")
    assert listed(back) == expected([(i, h) for i, _, h, _ in PAGES], least)
    payloads = {r.page_id: bytes(r.payload) for r in back.where("record_type = 'response'").collect()}
    assert all(payloads[i] == (h or "").encode() for i, _, h, _ in PAGES if i in payloads)


def test_tables(spark, odd, tmp_path):
    rows = [(r.page_id, r.html) for r in corpus.read(spark, odd, "pages").collect()]
    assert listed(web_archives.archived_pages(spark, odd)) == expected(rows)
    web_archives.write_archives(corpus.read(spark, odd, "pages").limit(0), f"{tmp_path}/none")
    assert web_archives.read_archives(spark, f"{tmp_path}/none").count() == 0


def test_each_record_is_a_frame_of_its_own(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string, w string").coalesce(1)
    web_archives.write_archives(pages, f"{tmp_path}/w")
    for file in (tmp_path / "w").glob("*.warc.zst"):
        data = file.read_bytes()
        size = int.from_bytes(data[4:8], "little")
        shared = zstandard.ZstdCompressionDict(data[8:8 + size])
        rest = data[8 + size:]
        while rest:
            one = zstandard.ZstdDecompressor(dict_data=shared).decompressobj()
            text = one.decompress(rest)
            assert text.startswith(b"WARC/1.1\r\n") and text.endswith(b"\r\n\r\n")
            rest = one.unused_data


def test_damage_is_noticed():
    fields, block = next(web_archives.parse(io.BytesIO(zstandard.compress(web_archives.record(1, "u", b"page", "now")))))
    assert web_archives.page(fields, block)[4] == 4
    with pytest.raises(ValueError):
        web_archives.page(fields, block.replace(b"page", b"pace"))
