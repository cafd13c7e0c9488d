"""Finding personal data with patterns and weakly supervised labelers, in built-in functions only.

E-mail addresses, IP addresses, card and phone numbers follow fixed patterns.
Credentials have no such pattern. For them, every long run of letters and digits
is a candidate, on which three labelers vote: a pattern for its shape, a word
list for what stands before it or how it begins, and its punctuation.
Expectation-maximisation over the counts of vote combinations estimates how far
each labeler can be trusted, and a logistic classifier of span features, trained
on the resulting probabilities, decides. Only the table of combinations, whose
size is fixed by the number of labelers and features, reaches the driver.
"""

from __future__ import annotations

from collections.abc import Callable
from math import exp, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from engagekit.llm.tables import documents, stored

#: Patterns of each kind, written so that no input makes them backtrack or recurse.
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){13,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<start:bigint,rank:int,end:bigint,kind:string>>"
CREDENTIAL = r"(?<![A-Za-z0-9])(?=[A-Za-z]*+[0-9])[A-Za-z0-9]{16,}+"
#: Characters before a candidate that labelers see.
CONTEXT = 16
RUN = 64
#: Words that introduce a credential, in English, German, French and Spanish.
INTRODUCING = (
    "password", "passwd", "passphrase", "passcode", "pwd", "pin", "secret", "token", "bearer", "credential", "authorization",
    "api key", "access key", "account key", "private key", "secret key", "license key", "recovery key", "session id", "signature",
    "passwort", "kennwort", "geheimnis", "zugangsdaten", "zugangscode", "schlüssel",
    "mot de passe", "clé", "jeton", "code d'accès", "identifiant",
    "contraseña", "clave", "secreto", "credencial", "código de acceso")
INTRODUCTIONS = rf"(?i)(?<!\p{{L}})(?:{'|'.join(INTRODUCING).replace(' ', '[ _-]?')})"
#: Beginnings of well-known access keys.
KEY_BEGINNINGS = r"^(?:AKIA|ASIA|ghp|gho|xox[abps]|sk)"
VOTES = ("shape", "word", "punctuation")
#: How often a labeler is expected to vote so on a false and on a true span, and for
#: how many spans of either sort that counts beside the spans found.
EXPECTED = {1: (0.1, 0.6), 0: (0.3, 0.3), -1: (0.6, 0.1)}
EXPECTED_SPANS = 10
FEATURES = ("one_case", "mixed", "long", "introduced", "assigned")


def spans(text: Column, pattern: str) -> Column:
    """(start, end, match, before) of the leftmost matches that do not overlap, in code points."""
    gaps, matches = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    nothing = F.array().cast("array<struct<start:bigint,end:bigint,match:string,before:string>>")
    pairs = F.zip_with(F.slice(gaps, F.lit(1), F.size(matches)), matches, lambda g, m: F.struct(g.alias("gap"), m.alias("match")))

    def add(done: Column, pair: Column) -> Column:
        start = done["at"] + F.length(pair["gap"])
        end = start + F.length(pair["match"])
        span = F.struct(start.alias("start"), end.alias("end"), pair["match"].alias("match"),
                        F.right(pair["gap"], F.lit(CONTEXT)).alias("before"))
        return F.struct(end.alias("at"), F.concat(done["found"], F.array(span)).alias("found"))

    start = F.struct(F.struct(F.lit(0).cast("bigint").alias("at"), nothing.alias("found")).alias("last"),
                     F.array(nothing).alias("runs"))

    # Appending copies a list, so spans are gathered in short runs that are joined at the end.
    def gathered(pairs: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(0), F.floor(F.size(pairs) / RUN)),
                           lambda k: F.slice(pairs, (k * RUN + 1).cast("int"), F.lit(RUN)))
        return F.aggregate(runs, start, lambda done, run: F.struct(
            F.aggregate(run, F.struct(done["last"]["at"].alias("at"), nothing.alias("found")), add).alias("last"),
            F.concat(done["runs"], F.array(done["last"]["found"])).alias("runs")),
            lambda done: F.flatten(F.concat(done["runs"], F.array(done["last"]["found"]))))

    # As the only element of an array, the pairs are found once for all runs.
    return F.flatten(F.transform(F.array(pairs), gathered))


def _named(rank: int, kind: str) -> Callable[[Column], Column]:
    return lambda span: F.struct(span["start"].alias("start"), F.lit(rank).alias("rank"), span["end"].alias("end"),
                                 F.lit(kind).alias("kind"))


def fixed_spans(text: Column) -> Column:
    """(start, rank, end, kind) of e-mail and IP addresses, card and phone numbers, in order of start."""
    def digits(span: Column) -> Column:
        return F.regexp_replace(span["match"], "[^0-9]", "")

    def size(span: Column) -> Column:
        return F.length(digits(span))

    tests = {
        "email": (EMAIL, text.contains("@"), lambda s: F.lit(True)),
        "ip": (IP, text.rlike(r"[0-9]\.[0-9]"), lambda s: F.forall(
            F.split(s["match"], r"\."), lambda part: (F.length(F.ltrim(part, F.lit("0"))) <= 3)
            & (F.right(part, F.lit(3)).cast("int") <= 255))),
        "card": (CARD, text.rlike(r"[0-9][\x20-]?[0-9]"), lambda s: size(s).between(14, 19)
                 & F.call_function("luhn_check", digits(s))),
        "phone": (PHONE, text.contains("+"), lambda s: size(s).between(10, 15)),
    }
    found = []
    for rank, kind in enumerate(KINDS):
        pattern, possible, valid = tests[kind]
        kept = F.transform(F.filter(spans(text, pattern), valid), _named(rank, kind))
        found.append(F.when(possible, kept).otherwise(F.array().cast(SPANS)))
    return F.array_sort(F.concat(*found))


def _judged(span: Column) -> Column:
    """A candidate with the labelers' votes (1, 0 or -1) and its features (0 or 1)."""
    match, before = span["match"], span["before"]
    n_digits = F.length(F.regexp_replace(match, "[^0-9]", ""))
    one_case, mixed = match.rlike("^(?:[0-9a-z]+|[0-9A-Z]+)$"), match.rlike("[A-Za-z]")
    word = before.rlike(INTRODUCTIONS) | match.rlike(KEY_BEGINNINGS)
    assigned = before.rlike("[=:]\\s*[\"']?$")
    votes = {"shape": F.when(~mixed | (n_digits < 2), -1).when(one_case, 1).otherwise(0),
             "word": F.when(word, 1).otherwise(-1),
             "punctuation": F.when(assigned, 1).when(before.rlike("[/.#@]$"), -1).otherwise(0)}
    features = {"one_case": one_case, "mixed": mixed, "long": F.length(match) >= 24,
                "introduced": word, "assigned": assigned}
    return F.struct(span["start"].alias("start"), span["end"].alias("end"), *[votes[v].alias(v) for v in VOTES],
                    *[features[f].cast("int").alias(f) for f in FEATURES])


def label_probabilities(counts: dict[tuple[int, ...], int], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """For each combination of votes, the probability of a true span.

    Labelers are taken to err independently; how often each votes which way on
    true and on false spans is estimated together with the share of true ones.
    """
    rates = [dict(EXPECTED) for _ in next(iter(counts), ())]
    share = 0.5
    true: dict[tuple[int, ...], float] = {}
    for _ in range(rounds):
        for votes in counts:
            odds = [log(1 - share), log(share)]
            for rate, vote in zip(rates, votes):
                odds = [o + log(r) for o, r in zip(odds, rate[vote])]
            true[votes] = 1 / (1 + exp(max(-500.0, min(500.0, odds[0] - odds[1]))))
        total = sum(counts.values())
        n_true = sum(n * true[votes] for votes, n in counts.items())
        share = (n_true + 1) / (total + 2)
        for k, rate in enumerate(rates):
            for vote in rate:
                given = [(n * true[v], n * (1 - true[v])) for v, n in counts.items() if v[k] == vote]
                rate[vote] = tuple((sum(g[k] for g in given) + EXPECTED_SPANS * expected) / (n + EXPECTED_SPANS)
                                   for k, n, expected in zip((1, 0), (total - n_true, n_true), EXPECTED[vote]))
    return true


def span_weights(rows: list[tuple[tuple[int, ...], float, int]], steps: int = 500) -> list[float]:
    """Weights, the constant first, of a logistic classifier for (features, probability, count) rows."""
    total = sum(n for _, _, n in rows) or 1
    weights = [0.0] * (1 + len(FEATURES))
    for _ in range(steps):
        slope = [0.01 * w for w in weights]
        for features, probability, n in rows:
            x = (1, *features)
            error = 1 / (1 + exp(-sum(w * v for w, v in zip(weights, x)))) - probability
            slope = [s + n / total * error * v for s, v in zip(slope, x)]
        weights = [w - s for w, s in zip(weights, slope)]
    return weights


def personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, base, added): spans of fixed kinds, and credentials, of each row.

    Both are arrays of (start, rank, end, kind) in order of start, counted in
    code points, the end exclusive. Candidates that overlap a fixed span are not
    added. Null and empty texts have no spans; every row is answered.
    """
    rows = documents(docs).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = rows.select("doc_id", fixed_spans(F.col("text")).alias("base"),
                        F.when(F.col("text").rlike("[0-9]"), spans(F.col("text"), CREDENTIAL)).alias("candidates"))
    # Read back from a table, the spans aren't searched for again with each candidate.
    found = stored(found, "personal-data").withColumn("candidates", F.transform(F.filter("candidates", lambda c: ~F.exists(
        "base", lambda b: (b["start"] < c["end"]) & (c["start"] < b["end"]))), _judged))
    combined = found.select(F.inline("candidates")).groupBy(*VOTES, *FEATURES).count().collect()
    counts: dict[tuple[int, ...], int] = {}
    for row in combined:
        votes = tuple(row[v] for v in VOTES)
        counts[votes] = counts.get(votes, 0) + row["count"]
    true = label_probabilities(counts)
    constant, *weights = span_weights([(tuple(row[f] for f in FEATURES), true[tuple(row[v] for v in VOTES)], row["count"])
                                       for row in combined])

    def accepted(span: Column) -> Column:
        return sum((span[f] * w for f, w in zip(FEATURES, weights)), F.lit(constant)) >= 0

    added = F.transform(F.filter("candidates", accepted), _named(len(KINDS), "credential"))
    return found.select("doc_id", "base", F.coalesce(added, F.array().cast(SPANS)).alias("added"))


def listed(found: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_of(found: Column, kind: str) -> Column:
    return F.size(F.filter(found, lambda s: s["kind"] == kind)).cast("long")
