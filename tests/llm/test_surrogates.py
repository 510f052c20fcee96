"""All persons, addresses and numbers in this file are made up for the tests."""

from __future__ import annotations

import re
from ipaddress import ip_address

from tessera.llm.surrogates import replace_personal_data, surrogate_dictionary

TEXTS = [
    "Write to ann.lee7@mail.example, or call +1 (555) 013-4477.",
    "Host 10.20.30.40. Card 4111 1111 1111 1111; also 4111111111111112!",
    "Mrs. Clara Novak met Mr Tom Novak. Novak left; Novakova stayed. Госпожа Анна Петрова.",
    "NOVAK and 1.2.3 and page 12 of 300, in 1999", "", None, "again ann.lee7@mail.example and bob@mail.example",
    "x" * 50000 + " 10.20.30.40", "DE44 5001 0517 5407 3249 31 and 078-05-1120",
]


def test_surrogates_keep_type_and_references(spark):
    docs = spark.createDataFrame(
        [(i, t, "keep", i) for i, t in enumerate(TEXTS)] + [(0, TEXTS[0], "keep", 0), (None, TEXTS[1], None, None)],
        "doc_id long, text string, pattern string, row_id int",
    )
    got = replace_personal_data(docs, "key")
    assert got.columns == docs.columns and got.count() == docs.count()
    rows = got.collect()
    by_id = {r.doc_id: r.text for r in rows}
    for i in (3, 4, 5):
        assert by_id[i] == TEXTS[i]
    m = re.fullmatch(r"Write to ([a-z]{3}\.[a-z]{3}\d@[a-p]+\.example), or call (\+\d \(\d{3}\) \d{3}-\d{4})\.", by_id[0])
    assert m and "ann.lee7" not in by_id[0] and "013-4477" not in by_id[0]
    again = re.fullmatch(r"again (\S+) and (\S+)", by_id[6])
    assert again[1] == m[1] and again[2] != m[1] and again[2].split("@")[1] == m[1].split("@")[1]
    net = re.fullmatch(r"Host (\d+\.\d+\.\d+\.\d+)\. Card (\d{4} \d{4} \d{4} \d{4}); also (\d{16})!", by_id[1])
    assert net and by_id[7] == "x" * 50000 + " " + net[1] and net[1] != "10.20.30.40"
    people = re.fullmatch(r"Mrs\. (\w+) (\w+) met Mr (\w+) (\w+)\. (\w+) left; Novakova stayed\. Госпожа ([а-яА-Я]+) ([а-яА-Я]+)\.", by_id[2])
    assert people and people[2] == people[4] == people[5] != "Novak" and people[6] != "Анна"
    assert people[1][-1] == "a" and people[3][-1] != "a"
    assert re.fullmatch(r"[A-Z]{2}\d\d \d{4} \d{4} \d{4} \d{4} \d\d and \d{3}-\d\d-\d{4}", by_id[8]) and by_id[8] != TEXTS[8]
    assert sorted(r.text for r in rows if r.doc_id == 0) == [by_id[0]] * 2
    assert [r.text for r in rows if r.doc_id is None] == [by_id[1]]
    assert replace_personal_data(docs.limit(0), "key").count() == 0
    assert {r.text for r in replace_personal_data(docs, "other").collect()} != {r.text for r in rows}


def test_no_surrogate_is_shared_or_real(spark):
    values = [("phone", f"{i:05d}") for i in range(900)]
    named = surrogate_dictionary(spark.createDataFrame(values * 2, "kind string, value string"), "k").collect()
    assert len(named) == 900
    assert len({r.surrogate for r in named} | {v for _, v in values}) == 1800


def test_phones_and_titles_of_each_language(spark):
    phones = {
        "fr": ["06 12 34 56 78", "01.23.45.67.89", "+33 1 23 45 67 89", "+33 (0)6 12 34 56 78", "0033 1 23 45 67 89"],
        "es": ["612 34 56 78", "91 234 56 78", "+34 612 34 56 78", "+34 91 234 56 78", "612 345 678"],
        "de": ["030/12 34 56 78", "0171 123 45 67", "(089) 12 34 56", "+49 (0)171 1234567", "06221 54321"],
        "en": ["07911 123456", "+44 (0)20 7946 0958", "555-123-4567", "(555) 123-4567"],
    }
    names = {
        "fr": ["M. Dupont", "Mlle Anne Dupont", "Dr Dupont"], "es": ["Sr. Ibarra", "Sra. Ana Ibarra", "Dra. Ibarra"],
        "de": ["Dr. Weber", "Herr Dr. Weber", "Frau Prof. Dr. Eva Weber"], "en": ["Dr. Kim Archer", "Prof. Archer", "Dr. He"],
    }
    cases = [(lang, x) for found in (phones, names) for lang, xs in found.items() for x in xs]
    left = [
        "on 05.06.2020 and 01-12-2020", "at 2021-03-04 05-06-07", "address 01-23-45-67-89-AB", "in 1999 2000 and 12 34 56",
        "King Sr. The end", "at 5 Maple Dr. It is old", "Herr Dr. med.", "size M. However",
    ]
    docs = spark.createDataFrame(
        [(i, f"({lang}) {x}, ok") for i, (lang, x) in enumerate(cases)] + [(100 + i, x) for i, x in enumerate(left)]
        + [(200, "Dr. Ana Sol, Sra. Ana Gil")], "doc_id long, text string",
    )
    got = {r.doc_id: r.text for r in replace_personal_data(docs, "key").collect()}
    for i, (lang, x) in enumerate(cases):
        new = re.fullmatch(rf"\({lang}\) (.+), ok", got[i])[1]
        if x[-1].isdigit():
            assert re.sub(r"\d", "0", new) == re.sub(r"\d", "0", x), (x, new)
            old_code, new_code = (re.match(r"(?:(?:\+|00)\d+ )?", number)[0] for number in (x, new))
            assert old_code == new_code
            old_groups, new_groups = re.findall(r"\d{2,}", x[len(old_code):]), re.findall(r"\d{2,}", new[len(new_code):])
            assert sum(a == b for a, b in zip(old_groups, new_groups)) <= 1, (x, new)
        else:
            titles = re.match(r"(?:(?:Herr|Frau|Mlle|M\.|Sra?\.|Dra?\.?|Prof\.) )+", x)[0]
            assert new.startswith(titles), (x, new)
            assert not set(x[len(titles):].split()) & set(new.split()), (x, new)
    assert [got[100 + i] for i in range(len(left))] == left
    again = re.fullmatch(r"Dr\. (\w+) \w+, Sra\. (\w+) \w+", got[200])
    assert again[1] == again[2] != "Ana"


def test_short_addresses_never_run_out(spark):
    values = [("email", f"{i:02d}@short.example") for i in range(100)]
    named = surrogate_dictionary(spark.createDataFrame(values, "kind string, value string"), "k").collect()
    assert len({r.surrogate for r in named}) == 100
    assert all(re.fullmatch(r"\d\d[a-p]*@[a-p]+\.example", r.surrogate) for r in named)


def test_endless_domain_does_not_end_the_job(spark):
    """A made-up address whose domain has far more labels than a host name may have."""
    text = "x@" + "a." * 200_000 + "example and jo@mail.example"
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert "jo@mail.example" not in replace_personal_data(docs, "key").first().text


def _texts(spark, *texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.text for r in replace_personal_data(docs, "key").orderBy("doc_id").collect()]


def test_surrogates_are_valid_of_their_type(spark):
    iban, card, private, public, phone = _texts(
        spark, "GB82 WEST 1234 5698 7654 32", "4111 1111 1111 1111", "192.168.7.9", "81.2.69.160", "+33 1 23 45 67 89")
    moved = iban.replace(" ", "")
    moved = moved[4:] + moved[:4]
    assert iban.startswith("GB") and int("".join(str(int(c, 36)) for c in moved)) % 97 == 1
    digits = [int(c) for c in card.replace(" ", "")][::-1]
    assert (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0 and card != "4111 1111 1111 1111"
    assert ip_address(private).is_private and ip_address(public).is_global
    assert phone.startswith("+33 ") and phone != "+33 1 23 45 67 89"


def test_names_are_followed_through_the_text(spark):
    first, other = _texts(spark, "Mr Tom Novak called. TOM NOVAK, or Tom, met Novak and Tomas.", "Tom and Novak are not named here.")
    m = re.fullmatch(r"Mr (\w+) (\w+) called\. (\w+) (\w+), or (\w+), met (\w+) and Tomas\.", first)
    assert m and m[1] == m[5] != "Tom" and m[2] == m[6] != "Novak" and (m[3], m[4]) == (m[1].upper(), m[2].upper())
    assert other == "Tom and Novak are not named here."
