"""Personal data against a plain Python version. All data here is made up."""

import hashlib
import random
import re

from hromada.llm.personal_data import find_personal_data, mask_personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _luhn(digits):
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d)
    return total % 10 == 0


def _good(kind, found):
    digits = re.sub("[^0-9]", "", found)
    return {"email": lambda: True, "ip": lambda: all(int(p) <= 255 for p in found.split(".")),
            "card": lambda: 14 <= len(digits) <= 19 and _luhn(digits),
            "phone": lambda: 10 <= len(digits) <= 15}[kind]()


def _base(text):
    spans = [(m.start(), i, f"{kind}:{m.start()}:{m.end()}") for i, (kind, p) in enumerate(PATTERNS.items())
             for m in re.finditer(p, text or "") if _good(kind, m[0])]
    return [s for _, _, s in sorted(spans)]


def _row(text):
    base = _base(text)
    counts = [sum(s.startswith(k + ":") for s in base) for k in PATTERNS]
    return (*counts, hashlib.sha256(",".join(base).encode()).hexdigest())


def test_equals_plain_version(spark):
    rng = random.Random(2)
    bits = ["a", "b.c", "@", ".", "1", "25", "255", "-", " ", "+", "+4", "%", "4417744280351547", "é\U0001f600",
            "x@y.zz", "(0", "10.0.0.7", "\n", "+1 (017) 555-7713", "4111 1111 1111 1111", "000300.1.2.3"]
    texts = [None, "", "a" * 5000, "1" * 5000, "1." * 3000, "a@" * 5000, "+" + "1 " * 30000, "a@b" + ".c" * 30000,
             "mail x@y.zz%q@r.st", "x@y.zz " * 300]
    texts += ["".join(rng.choices(bits, k=rng.randint(1, 40))) for _ in range(1500)]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, found string")
    got = {r.doc_id: tuple(r)[1:6] for r in find_personal_data(docs).collect()}
    wrong = [(t, got[i], _row(t)) for i, t in enumerate(texts) if got[i] != _row(t)]
    assert not wrong, (wrong[0][0] or "")[:200]
    assert find_personal_data(docs.limit(0)).count() == 0


def test_checksums_context_and_masks(spark):
    rows = [(1, "IBAN DE89 3704 0044 0532 0130 00, done", 5), (2, "code DE88 3704 0044 0532 0130 00, done", 5),
            (3, "her SSN: 123-45-6789.", 5), (4, "part 123-45-6789.", 5), (5, None, None),
            (6, "é to a.b@c.de or +37 8282 2463 1000 5 now", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars int")
    masked = mask_personal_data(docs)
    assert masked.schema == docs.schema
    got = {r.doc_id: (r.text, r.n_chars) for r in masked.collect()}
    assert got[1][0] == "IBAN <iban>, done" and got[2][0] == rows[1][1]
    assert got[3][0] == "her SSN: <ssn>." and got[4][0] == rows[3][1] and got[5] == (None, None)
    assert got[6] == ("é to <email> or <phone> now", 27)  # the card number lies inside the phone number


def test_account_numbers_before_other_words(spark):
    texts = {"ES91 2100 0418 4502 0005 1332 EUR": "<iban> EUR", "BE68539007547034 EUR 20": "<iban> EUR 20",
             "BE68 5390 0754 7034 BANK ES9121000418450200051332 OK": "<iban> BANK <iban> OK",
             "AT61 1904 3002 3457 3201 NO93 8601 1117 947 A": "<iban> <iban> A",
             "BE68 5390 0754 7035 EUR": "BE68 5390 0754 7035 EUR", "BE68 5390 0754 70342": "BE68 5390 0754 70342"}
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    assert [r.text for r in mask_personal_data(docs).collect()] == list(texts.values())
