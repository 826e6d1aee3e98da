"""Personal data against plain patterns, and identifiers that only their neighbours give away."""

import random
import re

from binwise.llm import personal

# All addresses, numbers and names here are made up for the test.
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def plain_spans(text):
    def check(number):
        digits = [int(c) for c in number]
        odd, even = digits[-1::-2], digits[-2::-2]
        return (sum(odd) + sum(d * 2 - 9 * (d > 4) for d in even)) % 10 == 0

    spans = [("email", *m.span()) for m in EMAIL.finditer(text)]
    spans += [("ip", *m.span()) for m in IP.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
    for kind, pattern, sizes in (("card", CARD, range(13, 20)), ("phone", PHONE, range(9, 16))):
        for m in pattern.finditer(text):
            digits = re.sub("[^0-9]", "", m[0])
            if len(digits) in sizes and (kind == "phone" or check(digits)):
                spans.append((kind, *m.span()))
    return spans


def test_spans_by_form_equal_plain_patterns():
    rng = random.Random(1)
    parts = ["a", "@", ".", "-", " ", "1", "255", "256", "+1", "(0", ")", "x_y%", "é", "4111 1111 1111 1111", "a@b.co", "1.2.3.4", "+49 30 12345678", "0"]
    for _ in range(30000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 14)))
        assert personal.spans_by_form(text) == plain_spans(text), text


def test_long_texts_take_linear_time():
    for text in ("a" * 2_000_000, "1" * 2_000_000, "1." * 500_000, "a@" * 500_000, "+1" + "(" * 1_000_000, "@" * 500_000):
        personal.spans_by_form(text)
        list(personal._identifiers(text, []))


def test_identifiers_are_found_by_their_neighbours(spark):
    rows = [f"Notes é of {k} say badge: user{k}@mail.example and more" for k in range(200)]
    rows += ["see badge: KX-482913, please", "order 99182734 came", None, "", "99182734", "badge:"]
    # Known only next to identifiers that the first round finds.
    rows += [f"badge: KX-5000{k:02d} then serial KX-5000{k:02d} ends" for k in range(30)] + ["the serial ZZ777123 counts"]
    docs = spark.createDataFrame([(k, t, "x", 0) for k, t in enumerate(rows)], "doc_id long, text string, spans string, row int")
    got = {r.doc_id: [(s.kind, rows[r.doc_id][s.start:s.end]) for s in r.spans] for r in personal.personal_spans(docs).collect()}
    assert got[0] == [("email", "user0@mail.example")]
    assert got[200] == [("context", "KX-482913")]
    assert [got[k] for k in range(201, 206)] == [[]] * 5
    assert got[len(rows) - 1] == [("context", "ZZ777123")]


def test_empty_table(spark):
    assert personal.personal_spans(spark.createDataFrame([], "doc_id long, text string")).collect() == []
