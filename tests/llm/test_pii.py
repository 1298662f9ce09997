import re

from shoplens.llm.pii import replace_personal_data

# Personal data made up for the test.
TEXTS = [
    "Mail anna.b@mail3.example.com or max@mail3.example.com, from 10.20.30.40.",
    "MAX!! max@mail3.example.com### 10.20.30.40!! token = \"b44e15e09fd311c3cf3163b66db44e15e09fd311\"",
    "Call +1 (017) 555-7713 ext, pay 4111 1111 1111 1111 or 4111111111111112; SSN 123-45-6789",
    "Mrs. Anna Berg met Herr Berg and г-жа Анна Иванова. Mrs. Berg left. DE89 3704 0044 0532 0130 00",
    "Version 1.2.3.4.5, 12 of 2024-01-01, no data: a@b 1234",
    None,
    "",
    "plain " * 30_000 + "zoe@mail1.example.com",
]


def luhn(number):
    digits = [int(c) for c in number if c.isdigit()][::-1]
    return sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])


def test_surrogates(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)] + [(0, TEXTS[0], "x")], "doc_id bigint, text string, value string")
    new = replace_personal_data(docs, "key")
    assert new.columns == docs.columns
    rows = new.orderBy("doc_id").collect()
    assert rows[0] == rows[1] and len(rows) == len(docs.collect())
    got = [r.text for r in rows[1:]]
    a, b = re.fullmatch(r"Mail (\w+\.\w@(\w+\.example\.\w+)) or (\w{3}@\2), from ([\d.]+)\.", got[0]), got[1]
    assert a and a[3] in b and a[4] in b and "max@" not in b and "10.20.30.40" not in b
    assert re.search(r'^MAX!! \S+### \S+!! token = "[0-9a-f]{40}"$', b) and "b44e15e0" not in b
    call = re.fullmatch(r"Call \+1 \(\d{3}\) \d{3}-\d{4} ext, pay (4\d{3} \d{4} \d{4} \d{4}) or (4\d{15}); SSN \d{3}-\d{2}-\d{4}", got[2])
    assert call and luhn(call[1]) % 10 == 0 and "7713" not in got[2] and "6789" not in got[2]
    name = re.match(r"Mrs\. (\w+) (\w+) met Herr (\w+) and г-жа [А-я]+ [А-я]+ова\. Mrs\. (\w+) left\. [A-Z]{2}\d\d \d{4}", got[3])
    assert name and name[2] == name[3] == name[4] and "Berg" not in got[3]
    assert got[4:7] == TEXTS[4:7]
    assert got[7].startswith("plain plain") and "zoe@" not in got[7]
    assert [r.text for r in replace_personal_data(docs, "other").orderBy("doc_id").collect()][1] != got[0]


def test_national_phone_numbers_and_card_groups(spark):
    """Numbers made up for the test; dates, amounts and other plain numbers stay."""
    numbers = ["555-123-4567", "555.123.4567", "555 123 4567", "1-800-555-0199", "030 1234567", "0171/1234567",
               "01 23 45 67 89", "020 7946 0958", "07700 900123", "3782 822463 10005"]
    plain = ["2024-01-02", "01.02.2024", "01-02-2024 10:30", "2024-01-02 03:04:05", "1234567", "1 234 567", "0.1234567",
             "12,345,678.90", "100 200 3000", "3.14159", "007", "1999-2004", "10 20 30 40 50"]
    rows = [(i, f"See {n}, then.") for i, n in enumerate(numbers + plain)]
    got = [r.text for r in replace_personal_data(spark.createDataFrame(rows, "doc_id bigint, text string"), "k").orderBy("doc_id").collect()]
    for (_, old), new in zip(rows[: len(numbers)], got):
        assert new != old and re.sub(r"\d", "9", new) == re.sub(r"\d", "9", old) and new[4] == old[4]
    assert luhn(got[len(numbers) - 1]) % 10 == 0
    assert got[len(numbers) :] == [t for _, t in rows[len(numbers) :]]


def test_whole_names_and_untitled_mentions(spark):
    """Names made up for the test."""
    texts = ["Anna came. Mrs Anna Berg called. Anna Berg signed; Berg's pen, Bergen stays.",
             "Mr O'Neil met Mr McDonald. McDonald and O'Neil left.", "Mr J. Smith and Mr. J.R. Smith: Smith!", "Anna Berg has no title."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = [r.text for r in replace_personal_data(docs, "k").orderBy("doc_id").collect()]
    assert re.fullmatch(r"(\w+) came\. Mrs \1 (\w+) called\. \1 \2 signed; \2's pen, Bergen stays\.", got[0])
    assert re.fullmatch(r"Mr (\w+) met Mr (\w+)\. \2 and \1 left\.", got[1])
    assert re.fullmatch(r"Mr [A-Z]\. (\w+) and Mr\. [A-Z]\. \1: \1!", got[2])
    assert not re.search(r"Anna|Berg\b|Neil|Donald|Smith", " ".join(got[:3])) and got[3] == texts[3]


def test_long_values_and_further_kinds(spark):
    """Secrets, keys and addresses made up for the test."""
    values = ["0123456789abcdef" * 10, "AKIA" + "Q7" * 8, "ghp_" + "a1B2" * 9, "fe80::1ff:fe23:4567:890a", "2001:db8:0:0:0:0:2:1",
              "5552345678", "x" * 90 + "@mail.example.com"]
    plain = ["a::b", "std::vector", "12:30:45", "1700000000", "AKIA", "C::"]
    rows = [(i, f"See {v}, then.") for i, v in enumerate(values + plain)]
    got = [r.text for r in replace_personal_data(spark.createDataFrame(rows, "doc_id bigint, text string"), "k").orderBy("doc_id").collect()]
    for value, new in zip(values, got):
        assert value not in new and (len(new) == len(value) + 11 or "@" in value)
    assert re.fullmatch(r"See [0-9a-f]{160}, then\.", got[0]) and got[1].startswith("See AKIA") and got[2].startswith("See ghp_")
    assert re.fullmatch(r"See [0-9a-f]{4}::[0-9a-f]{3}(:[0-9a-f]{4}){2}:[0-9a-f]{4}, then\.", got[3])
    assert got[len(values) :] == [t for _, t in rows[len(values) :]]


def test_a_surname_keeps_one_surrogate(spark):
    """Names made up for the test: many given names before one surname, and a name of five words."""
    firsts = [f"{a}{b}" for a in ("Ann", "Bet", "Cor", "Dor") for b in ("a", "ina", "ka", "ela", "is")]
    rows = [(i, f"Mrs {f} Berg came. Mrs Berg left. Prof. Dr. {f} Berg wrote.") for i, f in enumerate(firsts)]
    rows += [(100, "Mrs Anna Maria Luisa Clara Berg"), (101, "Mr " + "Xa" * 40), (102, "Mr " + "Ab " * 20_000)]
    got = [r.text for r in replace_personal_data(spark.createDataFrame(rows, "doc_id bigint, text string"), "k").orderBy("doc_id").collect()]
    found = [re.fullmatch(r"Mrs (\w+) (\w+) came\. Mrs (\w+) left\. Prof\. Dr\. (\w+) (\w+) wrote\.", t) for t in got[: len(firsts)]]
    assert len({x for m in found for x in (m[2], m[3], m[5])}) == 1 and len({m[1] for m in found}) == len(firsts)
    assert re.fullmatch(rf"Mrs (\w+ ){{4}}{found[0][2]}", got[-3]) and not re.search("Berg|Anna|Xa|Ab ", " ".join(got))


def test_many_values_stay_distinct(spark):
    """Short phone numbers and names have few surrogates, so first draws collide."""
    rows = [(i, f"+1 {i % 100:02d} {i // 100:02d}") for i in range(3000)]
    rows += [(10_000 + i, f"Mr. {chr(65 + i % 26)}{chr(97 + i // 26 % 26)}{chr(97 + i // 676)}x") for i in range(3000)]
    got = replace_personal_data(spark.createDataFrame(rows, "doc_id bigint, text string"), "k").collect()
    assert len({r.text for r in got}) == len(rows)
    assert not {r.text for r in got} & {t for _, t in rows}


def test_empty_table(spark):
    assert replace_personal_data(spark.createDataFrame([], "doc_id bigint, text string"), "k").count() == 0
