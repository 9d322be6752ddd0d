"""Licence texts and notices in documents, by digests of their canonical form.

Two copies of a licence differ in case, punctuation, line breaks, copyright statements,
parties' names and spelling.  The canonical form has none of these, so equal digests mean equal licences.
A document is looked up as a whole and line by line.
"""

from __future__ import annotations

import itertools
import re
from importlib import resources

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Spellings that licence texts use for one another.
EQUIVALENT = {"licence": "license", "sub license": "sublicense", "https": "http", "per cent": "percent", "favour": "favor", "copyright owner": "copyright holder"}

#: The one-line notices in common use, by SPDX identifier.
NOTICES = {
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License."],
    "ISC": ["Licensed under the ISC License."],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License.""",
    ],
    "GPL-3.0-only": ["This work is licensed under the GNU General Public License, version 3.", "Licensed under the GNU General Public License, version 3."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "This work is licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
}
#: Licence texts, a file for each edition: the SPDX identifier, and a number after "~" from the second on.
TEXTS = resources.files("clipstream.llm") / "license_texts"


def editions(template: str) -> list[str]:
    """The texts that ``template`` stands for: ``{{one||other}}`` is a place where copies of a licence differ."""
    parts = re.split(r"\{\{(.*?)\}\}", template, flags=re.S)
    choices = [part.split("||") if i % 2 else [part] for i, part in enumerate(parts)]
    return ["".join(chosen).strip() for chosen in itertools.product(*choices)]


def _known() -> dict[str, list[str]]:
    found = {name: list(notices) for name, notices in NOTICES.items()}
    for file in sorted(TEXTS.iterdir(), key=lambda f: f.name):
        found.setdefault(file.name.removesuffix(".txt").split("~")[0], []).extend(editions(file.read_text("utf-8")))
    return found


#: Whole licence texts, with and without their headings and appendices, and notices, by SPDX identifier.
KNOWN = _known()

#: Words that follow "copyright" in running text, where a statement has a sign, a year or a name.
RUNNING = "notices?|holders?|owners?|owner's|ownership|licen[sc]es?|laws?|statements?|interests?|disclaimers?|treaty|treaties|permission|protection|doctrines?|patents?|and|or|on|in|to|is|are|if|also|like|those|more|then|including|resulting|lines?|the (?:software|library|program)"
#: A line that states a copyright.  A bare "(c)" may also number a clause, so it needs a year or a placeholder;
#: "__" is a blank to fill in, within running text.
STATEMENT = (
    r"(?m)^(?![ \t]*__)[^\p{L}\p{N}\n©]*("
    rf"copyright(?![^\p{{L}}\p{{N}}\n©]*(?:(?:{RUNNING})(?![\p{{L}}\p{{N}}])|$))(?![\p{{L}}\p{{N}}])"
    r"|\(c\)(?=[^\n]*(?:(?<!\d)\d{4}(?!\d)|[<\[{]))|©|all rights reserved)[^\n]*$"
)

#: Names of parties, and addresses of a licence's publisher, which differ between copies.
PARTIES = {
    r"\b(neither the name|software is provided by|provided as is and|in no event shall)\b.{1,300}?\b(may be used|as is|all warranties|be liable)\b": "$1 $2",
    r" (?:51 franklin st(?:reet)?|59 temple place|675 mass ave)\b.{0,24}? (?:boston|cambridge) ma [0-9]{5}(?: [0-9]{4})?(?: usa)?\b": "",
}


def canonical(text: Column) -> Column:
    """``text`` in lower case, without copyright statements, parties' names, punctuation and double blanks, one spelling for each word."""
    plain = F.regexp_replace(F.lower(text), STATEMENT, " ")
    plain = F.regexp_replace(plain, r"[^\p{L}\p{N}]+", " ")
    for variant, usual in EQUIVALENT.items():
        plain = F.replace(plain, F.lit(variant), F.lit(usual))
    for named, usual in PARTIES.items():
        plain = F.regexp_replace(plain, named, usual)
    return F.trim(plain)


def known_texts(spark, texts: dict[str, list[str]] = KNOWN) -> DataFrame:
    """Licence texts as a table (license, text)."""
    return spark.createDataFrame([(k, t) for k, found in texts.items() for t in found], "license string, text string")


def find_licenses(docs: DataFrame, known: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document id: (id, document_license, notices).

    ``document_license`` is the licence that the whole text is, else null; ``notices`` are
    the licences that single lines name, sorted.  ``known`` has the texts to look for
    (license, text); of two licences with one canonical text, the first by name counts.
    Null and empty texts have neither.  Rows that share an id are seen as one document.
    """
    digests = known.select("license", F.sha2(canonical(F.col("text")), 256).alias("digest")).groupBy("digest").agg(F.min("license").alias("license"))
    text = F.coalesce(F.col(text_column), F.lit(""))
    units = F.concat(F.array(text), F.split(text, "\n"))
    looked_up = F.transform(units, lambda u, i: F.struct(F.sha2(canonical(u), 256).alias("digest"), (i == 0).alias("whole")))
    found = (
        docs.select(F.col(id_column).alias("_id"), F.explode(looked_up).alias("u"))
        .select("_id", "u.*")
        .join(digests, "digest")
        .groupBy("_id")
        .agg(F.min(F.when(F.col("whole"), F.col("license"))).alias("document_license"), F.sort_array(F.collect_set(F.when(~F.col("whole"), F.col("license")))).alias("notices"))
    )
    ids = docs.select(F.col(id_column)).distinct()
    none = F.array().cast("array<string>")
    return ids.join(found, F.col(id_column).eqNullSafe(F.col("_id")), "left").select(id_column, "document_license", F.coalesce("notices", none).alias("notices"))
