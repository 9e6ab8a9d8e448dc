"""Personal data in documents by aggregating weak labelers.

E-mail and network addresses, payment cards and international phone numbers are told by
their form. Names, birth dates and national numbers are not: candidates for these get votes
from three labelers, on their form, on names near them and on the words around them. How
far each labeler can be trusted is estimated by expectation-maximisation from how they agree
over the whole corpus. The resulting probabilities train the classifier that decides.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.spans import as_kind, listed, matches
from fleetlens.llm.tables import read_documents, stored, with_row_key

EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?=[0-9])(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9]++(?:[\x20-][0-9]++)*+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
BASE = ["email", "ip", "card", "phone"]

#: Common given names in the languages of the corpus.
GIVEN_NAMES = (
    "Anna|Antonio|Carlos|Carmen|Charles|Claire|David|Elena|Emma|Eva|Hans|Jan|Jean|John|José|Juan|Julia|Karl|Laura|"
    "Louis|Lucas|Luis|Maria|María|Marie|Martin|Mary|Michael|Paul|Peter|Pierre|Robert|Sophie|Thomas|William"
)
#: Words that a person's name follows.
NAME_WORDS = "patient|employee|contact|name|née|né|geborene?|nom|nombre"
#: Countries by the letters and digits that their account numbers (IBAN) have after country and check digits.
ACCOUNT_COUNTRIES = {
    11: "NO", 12: "BE", 14: "DK|FI|FO|GL|NL|FK|SD", 15: "MK|SI", 16: "AT|BA|EE|KZ|LT|LU|XK|MN", 17: "CH|HR|LI|LV",
    18: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 19: "AE|GI|IL|IQ|TL|OM|SO", 20: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG", 21: "PT|ST|LY",
    22: "IS|TR", 23: "BI|DJ|FR|GR|IT|MC|MR|SM", 24: "AL|AZ|BY|CY|DO|GT|HU|LB|PL|SV|NI", 25: "BR|EG|PS|QA|UA", 26: "JO|KW|MU",
    27: "MT|SC", 28: "LC", 29: "RU",
}
ACCOUNT = "|".join(rf"(?:{countries})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{rest}}}(?![0-9A-Za-z-])" for rest, countries in ACCOUNT_COUNTRIES.items())

#: Candidates that need votes. Names are proposed by their form, by a given name or by the words before them.
#: Each pattern first looks at the characters that every match begins with, which rules out most places in a text at once.
WEAK = {
    "name": r"(?=\p{Lu})(?:\b(?:Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Mme|Sra?|Name:)\.?\x20\p{Lu}\p{Ll}{1,20}(?:\x20\p{Lu}\p{Ll}{1,20})?"
    rf"|(?<!\p{{L}})(?:{GIVEN_NAMES})(?:[\x20-]\p{{Lu}}\p{{Ll}}{{1,20}}){{1,3}}(?!\p{{L}})"
    rf"|(?<=(?<!\p{{L}})(?i:{NAME_WORDS}):?\x20)\p{{Lu}}\p{{Ll}}{{1,20}}(?:[\x20-]\p{{Lu}}\p{{Ll}}{{1,20}}){{1,3}}(?!\p{{L}}))",
    "birth_date": r"(?=[0-9])(?<![0-9.-])(?:[0-3]?[0-9][./-][01]?[0-9][./-](?:19|20)[0-9]{2}|(?:19|20)[0-9]{2}-[01][0-9]-[0-3][0-9])(?![0-9.-])",
    "national_number": rf"(?=[A-Z0-9]{{2}}[0-9][0-9-])(?<![0-9A-Za-z-])(?:{ACCOUNT}|"
    r"(?:[0-9]{3}-[0-9]{2}-[0-9]{4}|[A-Z]{2}[0-9]{2}(?:\x20?[0-9]{4}){3,7}+)(?![0-9A-Za-z-]))",
}
#: Forms that hardly anything else has.
STRICT_FORM = r"^(?:(?:Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Mme|Sra?)\b|[0-9]{3}-[0-9]{2}-[0-9]{4}$|[A-Z]{2}[0-9]{2})"
PERSONAL_WORDS = r"(?i)\b(?:name|born|birth|dob|ssn|social security|passport|iban|patient|employee|geboren|name|né|née|nacid[oa]|contact)\b"
#: What follows a person's name.
BIRTH_WORDS = r"^,?\x20\(?(?i:born|geboren|née?|nacid[oa])\b"
OTHER_WORDS = r"(?i)\b(?:version|release|invoice|order|isbn|page|chapter|updated|published|copyright|street|model)\b"
#: Characters before a candidate that the context labeler reads.
CONTEXT = 40
LABELERS = ["form", "gazetteer", "context"]
ROUNDS = 50


def _base(text: Column) -> Column:
    """Spans that their form alone tells."""

    def digits(value: Column, least: int, most: int) -> Column:
        return F.length(F.regexp_replace(value, "[^0-9]", "")).between(least, most)

    def small(part: Column) -> Column:
        value = F.ltrim(part, F.lit("0"))
        return (F.length(value) <= 3) & (F.coalesce(value.try_cast("int"), F.lit(0)) <= 255)

    return F.concat(
        as_kind(matches(F.when(text.contains("@"), text), EMAIL), "email", 0),
        as_kind(matches(text, IP, lambda v: F.forall(F.split(v, r"\."), small)), "ip", 1),
        as_kind(matches(text, CARD, lambda v: digits(v, 12, 19) & F.call_function("luhn_check", F.regexp_replace(v, "[^0-9]", ""))), "card", 2),
        as_kind(matches(text, PHONE, lambda v: digits(v, 9, 15)), "phone", 3),
    )


def _candidates(text: Column) -> Column:
    """Weak candidates with the votes of each labeler: 1 for, -1 against, 0 for no opinion."""

    def voted(kind: str, order: int, pattern: str) -> Column:
        def votes(m: Column) -> Column:
            before = F.substring(text, F.greatest(m["start"] - CONTEXT, F.lit(0)) + 1, F.least(m["start"], F.lit(CONTEXT)))
            after = F.substring(text, m["end"] + 1, F.lit(CONTEXT)) if kind == "name" else F.lit("")
            return F.struct(
                m["start"].alias("start"), F.lit(order).alias("order"), m["end"].alias("end"), F.lit(kind).alias("kind"),
                F.when(m["value"].rlike(STRICT_FORM), 1).otherwise(0).alias("form"),
                F.when(F.concat_ws(" ", before, m["value"]).rlike(rf"\b(?:{GIVEN_NAMES})\b"), 1).otherwise(0).alias("gazetteer"),
                F.when(before.rlike(PERSONAL_WORDS) | after.rlike(BIRTH_WORDS), 1).when(before.rlike(OTHER_WORDS), -1).otherwise(0).alias("context"),
            )

        return F.transform(matches(text, pattern), votes)

    return F.concat(*[voted(kind, len(BASE) + i, pattern) for i, (kind, pattern) in enumerate(WEAK.items())])


def reliabilities(patterns: list[tuple[tuple[int, ...], int]]) -> list[float]:
    """Probability that a candidate is personal data, for each pattern of votes with its count.

    Expectation-maximisation for labelers that err independently: the share of true
    candidates and each labeler's votes on true and on other ones explain the counts.
    """
    truth = [1 / (1 + math.exp(-1.5 * sum(votes) + 0.5)) for votes, _ in patterns]
    for _ in range(ROUNDS):
        share = (1 + sum(p * n for p, (_, n) in zip(truth, patterns, strict=True))) / (2 + sum(n for _, n in patterns))
        odds = [math.log(share / (1 - share))] * len(patterns)
        for k in range(len(LABELERS)):
            for vote in (-1, 0, 1):
                cast = [(p, n) for p, (votes, n) in zip(truth, patterns, strict=True) if votes[k] == vote]
                # A vote for (against) starts as twice as likely on true (other) candidates.
                yes = (2 ** (vote > 0) + sum(p * n for p, n in cast)) / (4 + sum(p * n for p, (_, n) in zip(truth, patterns, strict=True)))
                no = (2 ** (vote < 0) + sum((1 - p) * n for p, n in cast)) / (4 + sum((1 - p) * n for p, (_, n) in zip(truth, patterns, strict=True)))
                odds = [o + math.log(yes / no) if votes[k] == vote else o for o, (votes, _) in zip(odds, patterns, strict=True)]
        truth = [1 / (1 + math.exp(-max(-30.0, min(30.0, o)))) for o in odds]
    return truth


def train_classifier(rows: list[tuple[list[float], float, int]]) -> list[float]:
    """Weights of a logistic regression on feature rows with soft labels and counts, slightly shrunk."""
    weights = [0.0] * len(rows[0][0])
    total = sum(n for *_, n in rows)
    for _ in range(500):
        slope = [0.001 * w for w in weights]
        for x, label, n in rows:
            off = 1 / (1 + math.exp(-sum(w * v for w, v in zip(weights, x, strict=True)))) - label
            slope = [s + off * v * n / total for s, v in zip(slope, x, strict=True)]
        weights = [w - s for w, s in zip(weights, slope, strict=True)]
    return weights


def _decision(candidates: DataFrame) -> dict[tuple[str, int, int, int], bool]:
    """The classifier's answer for each kind and pattern of votes that occurs.

    Only counts of patterns reach the driver: at most 27 for each kind, whatever the corpus.
    """
    counts = candidates.groupBy("kind", *LABELERS).count().orderBy("kind", *LABELERS).collect()
    if not counts:
        return {}
    votes = [tuple(row[name] for name in LABELERS) for row in counts]
    truth = reliabilities([(v, row["count"]) for v, row in zip(votes, counts, strict=True)])
    features = [[1.0, *map(float, v), *[float(row.kind == kind) for kind in WEAK]] for v, row in zip(votes, counts, strict=True)]
    weights = train_classifier([(x, p, row["count"]) for x, p, row in zip(features, truth, counts, strict=True)])
    return {
        (row.kind, *v): sum(w * f for w, f in zip(weights, x, strict=True)) > 0 and sum(v) > 0
        for row, v, x in zip(counts, votes, features, strict=True)
    }


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in every document.

    Columns: ``doc_id``, ``text_hash``, ``base`` (spans told by their form) and ``spans`` (these and
    the candidates accepted), arrays of ``start``, ``order``, ``end`` and ``kind``. Null and empty texts
    have none, equal rows get equal results, other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    scanned = stored(
        with_row_key(docs.select("doc_id", "text")).select("doc_id", "text_hash", _base(text).alias("base"), _candidates(text).alias("weak")),
        "personal_candidates",
    )
    accepted = [list(map(str, key)) for key, yes in _decision(scanned.select(F.inline("weak"))).items() if yes]
    keys = [":".join(key) for key in accepted]
    chosen = F.filter("weak", lambda c: F.concat_ws(":", c["kind"], *[c[name] for name in LABELERS]).isin(keys))
    spans = F.transform(chosen, lambda c: F.struct(c["start"].alias("start"), c["order"].alias("order"), c["end"].alias("end"), c["kind"].alias("kind")))
    return scanned.select("doc_id", "text_hash", "base", F.array_sort(F.concat("base", spans)).alias("spans"))


def personal_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, a digest and the places of personal data in every document."""

    def number(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return find_personal_data(read_documents(spark, data_dir)).select(
        "doc_id", *map(number, BASE), F.sha2(listed(F.col("base")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans")
    )
