"""Personal data against Python's own matcher; all addresses and numbers here are made up for the tests."""

import hashlib
import random
import re
import time

from pyspark.sql import functions as F

from pestgrid.llm import personal_data


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def brute(text):
    """Spans of the four kinds that are distinct by form, by start and kind."""
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    tests = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m[0].split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    ]
    found = sorted((m.start(), k, m.end()) for k, (p, ok) in enumerate(tests) for m in re.finditer(p, text or "") if ok(m))
    return [f"{personal_data.DISTINCT[k]}:{s}:{e}" for s, k, e in found]


def scanned(spark, texts):
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id int, text string, start int")
    rows = personal_data.scan(docs).select("doc_id", F.transform("personal_data", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])).alias("s"))
    return [r.s for r in rows.orderBy("doc_id").collect()]


def test_spans_match_python(spark):
    rng = random.Random(8)
    parts = ["é𝄞 ", "a", "@", ".", "b-c", "_", "%", "+", "1", "25", "255", "256", "000", "4111", " ", "-", "(", ")", "\n", "x@y.zz", "10.0.0.1",
             "4111 1111 1111 1111", "+49 30 1234567", "5500000000000004"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.choice([0, 3, 12, 60, 900]))) for _ in range(400)]
    texts += [None, "", "a@b.c_d@e.f", "1.2.3.4.5.6.7.8", "4" * 20, "0" * 12, "00000001.2.3.4", "+1" + "(" * 50]
    got = scanned(spark, texts)
    assert [[s for s in found if s.split(":")[0] in personal_data.DISTINCT] for found in got] == [brute(t) for t in texts]


def test_checksums_and_words_decide_on_other_kinds(spark):
    texts = ["pay to DE89 3704 0044 0532 0130 00 now", "pay to DE88 3704 0044 0532 0130 00 now", "GB82WEST12345698765432",
             "part 123-45-6789 of", "my social security number is 123-45-6789.", "social security 000-45-6789",
             "call 555-123-4567 or mobile (555) 123 4567", "lot 555-123-4567", "phone +1 (555) 123-4567"]
    assert scanned(spark, texts) == [["iban:7:34"], [], ["iban:0:22"], [], ["ssn:29:40"], [], ["local_phone:5:17", "local_phone:28:42"], [],
                                     ["phone:6:23"]]


def test_time_follows_the_length_of_a_text(spark):
    pieces = ["a", "1", "a.", "1.", "a@", "+1", "- 1", "x@y.zz ", "A1B2", "@a.a", "+1 (555) 123-4567 ", "call 555-123-4567 x@y.zz "]

    def seconds(n):
        docs = spark.createDataFrame([(piece * (n // len(piece)),) for piece in pieces], "text string").repartition(4)
        start = time.time()
        personal_data.scan(docs).agg(F.sum(F.size("personal_data"))).collect()
        return time.time() - start

    seconds(1000)
    assert seconds(2_000_000) < 3 * seconds(1_000_000) < 120


def test_report_over_documents(spark, sf001):
    rows = personal_data.personal_spans(spark, sf001).collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    assert len(rows) == len(texts)
    for r in rows:
        spans = brute(texts[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert r.n_email + r.n_ip + r.n_card + r.n_phone == len(spans) and set(spans) <= set(r.spans.split(","))
