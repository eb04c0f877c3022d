"""Licence statements and surrogates on made-up texts."""

from __future__ import annotations

import re
import time
import textwrap

from gridpulse.llm import licenses, surrogates


def test_canonical_texts_match_whole_units_only(spark):
    texts = [
        "LICENCED under the Apache   licence -- version 2.0",
        "Intro.\nLicensed under CC BY-NC 4.0.\nLicensed under CC BY 4.0!",
        "It is said to be licensed under the MIT License.",
        "Copyright (c) 2020 Somebody\n\nLicensed under the MIT License.\n",
        None,
        "",
    ]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, license string")
    got = {(r.doc_id, r.line, r.license) for r in licenses.scan_licenses(docs).collect()}
    assert got == {
        (0, 0, "Apache-2.0"), (0, 1, "Apache-2.0"), (1, 2, "CC-BY-NC-4.0"), (1, 3, "CC-BY-4.0"), (3, 0, "MIT"), (3, 3, "MIT"),
    }
    own = spark.createDataFrame([("Own", "Intro. Do as you like")], "license string, license_text string")
    assert licenses.scan_licenses(docs, own).count() == 0
    assert licenses.scan_licenses(docs.limit(0)).count() == 0


def test_every_lead_in_goes_with_every_name(spark):
    leads = [f"{work}{verb} under {the}" for work in ("", "This work is ") for verb in ("licensed", "released", "distributed", "available") for the in ("", "the ")]
    notices = [(f"{lead}{name}.".capitalize(), license_id) for license_id, names in licenses.NAMES.items() for name in names for lead in leads]
    docs = spark.createDataFrame([(i, "Intro.\n" + notice) for i, (notice, _) in enumerate(notices)], "doc_id long, text string")
    got = sorted((r.doc_id, r.line, r.license) for r in licenses.scan_licenses(docs).collect())
    assert got == [(i, 2, license_id) for i, (_, license_id) in enumerate(notices)]


def test_full_texts_match_however_they_are_wrapped(spark):
    # Made-up copyright holders.
    texts = {path.stem: path.read_text() for path in licenses.TEXTS.glob("*.txt")}
    assert {"MIT", "BSD-2-Clause", "BSD-3-Clause", "Apache-2.0", "GPL-3.0-only"} <= set(texts)
    copies = list(texts.items())
    for license_id in ("MIT", "BSD-2-Clause", "BSD-3-Clause", "ISC"):
        for width in range(40, 90, 7):
            body = "\n".join(textwrap.fill(part, width) for part in texts[license_id].split("\n"))
            copies.append((license_id, f"Copyright (c) 2021, Ada Example\nAll rights reserved.\n\n{body}"))
    copies.append(("MIT", "The MIT License (MIT)\n\nCopyright 2020 Ada Example\n\n" + texts["MIT"]))
    copies.append(("BSD-3-Clause", texts["BSD-3-Clause"].replace("the copyright holder nor", "Example Inc. nor")))
    copies.append(("Apache-2.0", texts["Apache-2.0"].split("END OF TERMS")[0]))
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate([*copies, ("", texts["MIT"] + "But not on Sundays.")])], "doc_id long, text string")
    got = sorted((r.doc_id, r.license) for r in licenses.scan_licenses(docs).where("line = 0").collect())
    assert got == [(i, license_id) for i, (license_id, _) in enumerate(copies)]


def test_notices_in_other_words(spark):
    mit = next(text for name, text in licenses.full_texts() if name == "MIT")
    texts = {
        "Apache-2.0": 'Licensed under the Apache License, Version 2.0 (the "License");\nyou may not use this file except in compliance',
        "MIT": "// SPDX-License-Identifier: MIT",
        "BSD-3-Clause": "# SPDX-License-Identifier: BSD-3-Clause\nimport x",
        "whole": f"MIT License\n\nCopyright (c) 2020 Some One\nPortions copyright (c) 2021 Another One\n\n{mit}",
        "none": "SPDX-License-Identifier: unknown\nThe license is here.",
    }
    docs = spark.createDataFrame(list(enumerate(texts.values())), "doc_id long, text string")
    got = sorted((r.doc_id, r.line, r.license) for r in licenses.scan_licenses(docs).collect())
    assert got == [(0, 1, "Apache-2.0"), (1, 0, "MIT"), (1, 1, "MIT"), (2, 1, "BSD-3-Clause"), (3, 0, "MIT")]


def luhn(number: str) -> int:
    digits = [int(d) for d in re.sub(r"\D", "", number)][::-1]
    return sum(digits[0::2] + [sum(divmod(2 * d, 10)) for d in digits[1::2]]) % 10


def test_surrogates_keep_type_format_and_identity(spark):
    # Made-up personal data.
    texts = [
        "Write to ada.42@mail8.example.com or +1 (988) 555-2485, now.",
        "ada.42@mail8.example.com again; card 4539-1488-0343-6467, from 42.144.35.254.",
        'token = "1beb58b8af68854f0e" and password=b7db7aa4a5',
        "Mrs. Jane Smith met Mr Brown and Г-жа Иванова; Mrs. Jane Smith left. 2021 was 3.14.",
        "Nothing here.",
        None,
        "",
    ]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, new string, key int")
    rows = surrogates.replace_personal_data(docs.union(docs.where("doc_id = 0")), "k")
    assert rows.columns == docs.columns
    got = {r.doc_id: r.text for r in rows.collect()}
    assert rows.count() == len(texts) + 1
    assert [got[i] for i in (4, 5, 6)] == texts[4:]
    mail, phone = re.fullmatch(r"Write to ([a-z]{3}\.\d\d@[a-z]{4}\d\.example\.com) or (\+1 \(\d{3}\) \d{3}-\d{4}), now\.", got[0]).groups()
    again, card, ip = re.fullmatch(r"(\S+) again; card (\d{4}-\d{4}-\d{4}-\d{4}), from (\d+\.\d+\.\d+\.\d+)\.", got[1]).groups()
    assert again == mail and luhn(card) == luhn("4539-1488-0343-6467") == 0 and ip != "42.144.35.254"
    assert re.fullmatch(r'token = "\w{18}" and password=\w{10}', got[2]) and "1beb58" not in got[2]
    women = re.fullmatch(r"(Mrs\. \w+ \w+) met Mr \w+ and Г-жа [А-Яа-я]+; (Mrs\. \w+ \w+) left\. 2021 was 3\.14\.", got[3]).groups()
    assert women[0] == women[1] != "Mrs. Jane Smith"
    assert women[0].split()[1] in surrogates.NAMES["woman", "latin"]
    assert {r.text for r in surrogates.replace_personal_data(docs, "other").where("doc_id = 0").collect()} != {got[0]}


def test_people_keep_their_names_within_and_across_texts(spark):
    # Made-up people.
    texts = ["John Smith came. Mr John Smith met Mr Smith; John Smith's wife, Mrs Smith, saw Smithson.", "Mr Smith and Mr James Smith", "John Smith is not titled here."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in surrogates.replace_personal_data(docs, "k").collect()}
    given, family = re.match(r"(\w+) (\w+) came", got[0]).groups()
    assert got[0] == texts[0].replace("John", given).replace("Smith ", f"{family} ").replace("Smith;", f"{family};").replace("Smith'", f"{family}'").replace("Smith,", f"{family},")
    assert {given, family}.isdisjoint({"John", "Smith"})
    other = re.fullmatch(rf"Mr {family} and Mr (\w+) {family}", got[1]).group(1)
    assert other not in (given, "James") and got[2] == texts[2]


def test_no_part_of_an_entity_stays(spark):
    # Made-up personal data of many forms; the words after the bar must not stay.
    cases = """Mr O'Brien came, O'Brien's car|Brien
        Mrs Smith-Jones and Smith-Jones Ltd|Jones Smith
        Mr John Ronald Tolkien; Ronald left|John Ronald Tolkien
        Dr Alan Turing|Alan Turing
        Sra. López y Srta. María del Carmen|López María Carmen
        Frau Dr. Weber, Prof. J. K. Huber|Weber Huber
        Herr von Braun|Braun
        call 555-123-4567 or 555.987.6543|123 4567 987 6543
        number 123-45-6789|123 45 6789
        host 2001:db8:85a3:0:0:8a2e:370:7334 and fe80::1ff:fe23|85a3 7334 fe23
        card 4539 1488 0343 6467|4539 1488 0343 6467"""
    kept = ["ISBN 978-3-16-148410-0", "at 1700000000000 ms", "12:30:45 std::vector a::b", "Mr and Mrs", "10-11-2023, 2023-11-10", "Drop it. Mister X", "1.2.3"]
    texts = [line.strip().split("|") for line in cases.split("\n")]
    docs = spark.createDataFrame([*enumerate(t for t, _ in texts), *enumerate(kept, 100)], "doc_id long, text string")
    got = {r.doc_id: r.text for r in surrogates.replace_personal_data(docs, "k").collect()}
    for i, (text, parts) in enumerate(texts):
        assert not set(re.findall(r"\w+", got[i])) & set(parts.split()), (text, got[i])
        assert len(got[i].split()) == len(text.split())
    assert [got[i] for i in range(100, 100 + len(kept))] == kept


def test_long_runs_without_blanks_take_linear_time(spark):
    runs = ["aB3" * 400_000, "7" * 1_000_000, "a.b-" * 250_000, "x@" * 500_000, "Mr a " * 300_000]  # made-up encoded data
    docs = spark.createDataFrame([*enumerate(runs), (9, runs[0] + " a@b.com")], "doc_id long, text string")
    start = time.monotonic()
    got = {r.doc_id: r.text for r in surrogates.replace_personal_data(docs, "k").collect()}
    assert time.monotonic() - start < 60
    assert [got[i] for i in range(len(runs))] == runs and got[9] != runs[0] + " a@b.com"


def test_addresses_of_any_script_change(spark):
    # Made-up addresses and secrets; some have no letter or digit to replace.
    names = ["γιώργος", "محمد", "王小明", "łukasz", "сергей", "राजेश", "ひろし", "𠮷田", "Ωμέγα", "e\u0301va"]
    mails = [f"{name}@{host}" for name in names for host in ("例え.jp", "例え.com")] + ["_@-.jp", "_@-.com"]
    docs = spark.createDataFrame([(i, f"Write to {mail} now") for i, mail in enumerate(mails)] + [(99, "password=------")], "doc_id long, text string")
    got = {r.doc_id: r.text for r in surrogates.replace_personal_data(docs, "k").collect()}
    assert len(set(got.values())) == len(mails) + 1 and got[99] != "password=------"
    for i, mail in enumerate(mails):
        local = re.fullmatch(r"Write to (\S+)@\S+\.example\.com now", got[i]).group(1)
        name = mail.split("@")[0]
        assert name == "_" or (len(local) == len(name) and not set(local) >= set(name))


def test_crowded_surrogates_stay_distinct(spark):
    entities = spark.range(3000).selectExpr("concat('Mr ', chr(cast(65 + id % 26 as int)), 'a', translate(cast(id as string), '0123456789', 'abcdefghij')) as entity")
    rows = surrogates.assign_surrogates(entities, "k").collect()
    names = {r.entity for r in rows}
    assert len(names) == len(rows) == 3000
    assert len({r.surrogate for r in rows} - names) == 3000


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert surrogates.replace_personal_data(docs, "k").count() == 0
