"""Surrogates keep form, identity and distinctness. All personal data here is made up."""

import re

from tests.llm.texts import documents
from tickbars.llm.surrogates import replace_personal_data


def test_surrogates(spark):
    texts = ["Mail ann.b7@mail.example or +49 (30) 123-4567, 10.0.0.255.", "ANN.B7@mail.example again", "Mrs. Smith met Mr. Smith", "Mrs Smith", None, "", "clean text 12", "\x01\x03 a \x01ann.b7@mail.example\x01\x02\x03"]
    got = {r["doc_id"]: r for r in replace_personal_data(documents(spark, texts), "k").collect()}
    assert [got[i]["n_entities"] for i in range(8)] == [3, 1, 2, 1, 0, 0, 0, 1]
    assert re.fullmatch(r"Mail [a-z]{3}\.[a-z]\d@[a-z]{4}\.[a-z]{7} or \+\d\d \(\d\d\) \d{3}-\d{4}, \d\d\.\d\.\d\.\d{3}\.", got[0]["text"])
    assert got[1]["text"].split()[0].lower() == got[0]["text"].split()[1]
    she, he = re.fullmatch(r"Mrs\. ([A-Z][a-z]+a) met Mr\. ([A-Z][a-z]+on)", got[2]["text"]).groups()
    assert she != he and got[3]["text"] == f"Mrs {she}"
    assert [got[i]["text"] for i in (4, 5, 6)] == [None, "", "clean text 12"]
    assert got[7]["text"] == "\x01\x03 a \x01" + got[0]["text"].split()[1] + "\x01\x02\x03"


def test_surrogates_stay_distinct_where_a_form_is_used_up(spark):
    """Every address of four single digits below is real, so none is free as a surrogate; one address has no Latin letter."""
    addresses = [f"{n // 1000}.{n // 100 % 10}.{n // 10 % 10}.{n % 10}" for n in range(10_000)]
    texts = [" and ".join(addresses), "例子@人名.公司", "ישראל@דואר.קום"]
    got = {r["doc_id"]: r for r in replace_personal_data(documents(spark, texts), "k").collect()}
    made = got[0]["text"].split(" and ")
    assert got[0]["n_entities"] == 10_000 == len(set(made)) and not set(made) & set(addresses)
    assert all(re.fullmatch(r"\d\.\d\.\d\.\d\d+", m) for m in made)
    for i in (1, 2):
        assert got[i]["text"] != texts[i] and [len(p) for p in re.split("[@.]", got[i]["text"])] == [len(p) for p in re.split("[@.]", texts[i])]


def test_whole_names_and_their_later_mentions(spark):
    texts = ["Mr. John Smith came. Smith's dog saw John Smith and Smithson.", "Mr McDonald, Mr O'Brien, Frau Dr. Müller-Lüdenscheidt and Dr. J. van Berg; later O'Brien told Berg I left.", "王小明先生来了。王小明走了。", "السيد محمد هنا", "No title: Smith"]
    got = {r["doc_id"]: r for r in replace_personal_data(documents(spark, texts), "k").collect()}
    john, smith = re.fullmatch(r"Mr\. (\w+) (\w+) came\. \2's dog saw \1 \2 and Smithson\.", got[0]["text"]).groups()
    assert john != smith and not {john, smith} & {"John", "Smith"} and got[0]["n_entities"] == 3
    brien, berg = re.fullmatch(r"Mr \w+, Mr (\w'\w+), Frau Dr\. \w+-\w+ and Dr\. \w+\. van (\w+); later \1 told \2 I left\.", got[1]["text"]).groups()
    assert not re.search("Donald|Brien|Müller|Lüden|Berg|J[.]", got[1]["text"]) and got[1]["n_entities"] == 6
    assert re.fullmatch(r"(\w{3})先生来了。\1走了。", got[2]["text"]) and "王小明" not in got[2]["text"]
    assert "محمد" not in got[3]["text"] and got[4]["text"] == texts[4]


def test_one_person_has_one_surrogate_whatever_the_title(spark):
    texts = ["Dr. Smith met us. Ms. Smith left. Smith called.", "Mrs. Smith and Mr. Smith and Dr. Smith", "John Smith called Mary Jones. Jones was out, and John too."]
    got = [r["text"] for r in replace_personal_data(documents(spark, texts), "k").orderBy("doc_id").collect()]
    smith = re.fullmatch(r"Dr\. (\w+a) met us\. Ms\. \1 left\. \1 called\.", got[0])[1]
    assert re.fullmatch(rf"Mrs\. {smith} and Mr\. \w+on and Dr\. {smith}", got[1])
    assert re.fullmatch(r"(\w+) (\w+) called (\w+) (\w+)\. \4 was out, and \1 too\.", got[2]) and not re.search("John|Smith|Mary|Jones", got[2])


def test_numbers_that_name_no_person_stay_and_addresses_remain_addresses(spark):
    stay = ["2021-03-04 12:30:45", "at 2021/03/04 12:30", "04.03.2021 1230", "ISBN 978-3-16-148410-0 x", "9783161484100"]
    go = ["192.168.1.17", "+1 (555) 010-9999", "555-010-9999", "4000 1234 5678 9010", "0301234567"]
    got = [r["text"] for r in replace_personal_data(documents(spark, stay + go), "k").orderBy("doc_id").collect()]
    assert got[:5] == stay
    for old, new in zip(go, got[5:], strict=True):
        assert new != old and re.sub("[0-9]", "9", new) == re.sub("[0-9]", "9", old)
    assert all(int(octet) < 256 for octet in got[5].split("."))
