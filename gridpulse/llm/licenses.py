"""Licence scans by digests of canonical text."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.llm.common import read_documents, whole_text

#: What licences are called in a notice, by SPDX identifier.
NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache License, Version 2", "Apache 2.0 License", "Apache 2.0", "Apache 2 License"],
    "MIT": ["MIT License", "MIT", "Expat License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "BSD 2-Clause", "Simplified BSD License", 'BSD 2-Clause "Simplified" License'],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "BSD 3-Clause", "New BSD License", "Modified BSD License", 'BSD 3-Clause "New" or "Revised" License'],
    "ISC": ["ISC License", "ISC"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "Mozilla Public License v2.0", "MPL 2.0", "MPL v2.0"],
    "CC0-1.0": ["CC0 1.0", "CC0", "CC0 1.0 License", "CC0 1.0 Universal", "CC0 1.0 Universal License", "Creative Commons Zero 1.0 Universal", "Creative Commons Zero v1.0 Universal"],
}
for _id, _short, _long, _versions in [
    ("GPL-2.0", "GPL", "General Public License", ("2", "2.0")),
    ("GPL-3.0", "GPL", "General Public License", ("3", "3.0")),
    ("LGPL-2.1", "LGPL", "Lesser General Public License", ("2.1",)),
    ("LGPL-3.0", "LGPL", "Lesser General Public License", ("3", "3.0")),
    ("AGPL-3.0", "AGPL", "Affero General Public License", ("3", "3.0")),
]:
    _called = [f"{gnu}{name}{mark}{v}" for gnu in ("GNU ", "") for name in (_short, _long) for mark in (" version ", " v", "v", " ") for v in _versions]
    NAMES[f"{_id}-only"] = [*_called, *(f"{name} only" for name in _called)]
    NAMES[f"{_id}-or-later"] = [f"{name} or {later}" for name in _called for later in ("later", "any later version", "(at your option) any later version")]
for _short, _long in {"BY": "", "BY-SA": "-ShareAlike", "BY-NC": "-NonCommercial", "BY-ND": "-NoDerivatives", "BY-NC-SA": "-NonCommercial-ShareAlike", "BY-NC-ND": "-NonCommercial-NoDerivatives"}.items():
    NAMES[f"CC-{_short}-4.0"] = [f"{name}{end}" for name in (f"CC {_short} 4.0", f"Creative Commons Attribution{_long} 4.0") for end in ("", " License", " International", " International License")]

#: How a notice leads in to the name of a licence, in canonical text; all of them mean the same.
LEAD_IN = r"^(?:(?:this|the) \p{L}+ is )?(?:licensed|released|distributed|published|(?:made )?available) under (?:the terms of )?(?:the |an? )?|^spdx license identifier "

#: What a notice may say after the name, in canonical text: that it calls it "the License" from here on.
LEAD_OUT = r"^(licensed under .{1,100}?) the license$"

#: Full licence texts, in files named by SPDX identifier, without the titles and copyright lines of short ones.
TEXTS = Path(__file__).with_name("license_texts")

#: What follows the terms of some licences; copies often leave it out.
TERMS_END = "END OF TERMS AND CONDITIONS"

#: Canonical texts that are licences or notices have one of these, and so have the texts as written.
MARKED_BODY = "licen|permission|redistribut"
MARKED = rf"(?i){MARKED_BODY}|(?:released|distributed|published|available)\P{{L}}+under"

#: Lines that name who holds the copyright. Terms may also have a line that starts with the word.
COPYRIGHT_LINE = (
    r"(?m)^[^\p{L}\n(©]*(?i:(?:portions|parts) )?(?:(?:(?i:copyright)[ \t:]*)?(?:©|\((?i:c)\)[ \t]*(?:(?i:copyright)|[<\[{\d]))"
    r"|(?i:copyright)[ \t:]*(?:\((?i:c)\)|[<\[{\d])|Copyright (?!Licen[sc]e|Holder|Owner|Notice|Law|Act\b)\p{Lu}|(?i:all rights reserved)\W*$)[^\n]*$"
)

#: Where licences name their holder or author, in canonical text.
HOLDER = r"\b(name of|provided by|event shall)(?: [\p{L}\p{N}]+){1,15}? (nor the names of|as is|be liable)\b"

#: Spellings that mean the same in a licence, after lower-casing.
SPELLINGS = {
    "licence": "license",
    "licenced": "licensed",
    "sublicence": "sublicense",
    "copyright holder": "copyright owner",
    "noncommercial": "non commercial",
    "organisation": "organization",
    "whilst": "while",
    "https": "http",
}


def canonical_text(text: Column) -> Column:
    """A licence text without what may differ between copies of it.

    Lines that name a copyright holder go, and so do holders named in the terms
    of short licences. Letters become lower case, equivalent spellings become
    one, and every run of other characters than letters and digits becomes one
    space. The lead-ins of notices become one.
    """
    text = F.regexp_replace(text, COPYRIGHT_LINE, " ")
    text = F.btrim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))
    for other, usual in SPELLINGS.items():
        text = F.regexp_replace(text, rf"\b{other}\b", usual)
    text = F.regexp_replace(text, HOLDER, "$1 $2")
    return F.regexp_replace(F.regexp_replace(text, LEAD_IN, "licensed under "), LEAD_OUT, "$1")


def license_digest(text: Column) -> Column:
    return F.sha2(canonical_text(text), 256)


def full_texts() -> list[tuple[str, str]]:
    """Licence texts with and without what copies put before or after the terms."""
    found = []
    for path in sorted(TEXTS.glob("*.txt")):
        license_id, text = path.stem, path.read_text(encoding="utf-8")
        terms, end, _ = text.partition(TERMS_END)
        bodies = [text, terms, terms + end] if end else [text]
        titles = [""]
        if len(text) < 2000:
            names = NAMES[license_id]
            titles += [f"{the}{name}{mark}\n" for name in names for the in ("", "The ") for mark in ("", f" ({license_id})")]
        found += [(license_id, title + body) for title in titles for body in bodies]
    return found


def known_licenses(spark: SparkSession) -> DataFrame:
    """The built-in notices and full texts as a table of licence texts."""
    notices = [(license_id, f"Licensed under {name}") for license_id, names in NAMES.items() for name in (license_id, *names)]
    return spark.createDataFrame(notices + full_texts(), "license string, license_text string")


def scan_licenses(docs: DataFrame, licenses: DataFrame | None = None) -> DataFrame:
    """Documents that are a known licence text, or state one as a line.

    ``licenses`` has ``license`` and ``license_text``, by default the built-in
    notices and full texts. Whole units are compared: a text as a whole (``line`` 0), and each of its lines, counted
    from 1. Returns ``doc_id``, ``line``, ``license`` and ``digest`` for each
    match, so a document without any has no row; missing and empty texts never
    match. Repeated rows match each by themselves.

    Digests are joined as whole keys. Units without any word that marks a
    licence are only compared when a known text does without them too.
    """
    spark = docs.sparkSession
    known = (known_licenses(spark) if licenses is None else licenses).select("license", license_digest(F.col("license_text")).alias("digest"), canonical_text(F.col("license_text")).alias("body"))
    known = known.where("body <> ''")
    text = whole_text()
    needs_word = known.where(~F.col("body").rlike(MARKED_BODY)).isEmpty()
    lines = F.transform(F.split(text, "\n", -1), lambda line, i: F.struct((i + 1).alias("line"), line.alias("unit")))
    whole = F.array(F.struct(F.lit(0).alias("line"), text.alias("unit")))
    units = F.concat(whole, lines)
    if needs_word:
        units = F.filter(units, lambda u: u["unit"].rlike(MARKED))
    units = docs.select("doc_id", F.explode(units).alias("u")).select("doc_id", "u.line", license_digest(F.col("u.unit")).alias("digest"))
    return units.join(known.select("digest", "license").distinct(), "digest").select("doc_id", "line", "license", "digest")


def scan_licenses_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence statements in the documents table."""
    return scan_licenses(read_documents(spark, tables_dir))
