"""Accounts that probably belong to one person."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.text import clean_label, tokens
from kestrel.session import shared_dir
from kestrel.sources.tables import read_table

# Accented Latin letters, and what is typed in their place.
ACCENTED = "àáâãäåçèéêëìíîïñòóôõöøùúûüýÿąćęłńśźżčďěňřšťůž"
PLAIN = "aaaaaaceeeeiiiinoooooouuuuyyacelnszzcdenrstuz"
# An address has at most 64 characters before the @; longer ones only match whole.
LONGEST_LOCAL = 64

# What two accounts can have in common, and how often each outcome is expected
# among pairs of one person and of two: where learning starts.
EVIDENCE = {
    "name": (["one word", "up to two typos", "same"], [0.05, 0.25, 0.70], [0.70, 0.15, 0.15]),
    "email": (["one typo", "same before the @"], [0.40, 0.60], [0.70, 0.30]),
    "birth_year": (["different", "unknown", "same"], [0.05, 0.25, 0.70], [0.80, 0.17, 0.03]),
    "country": (["different", "unknown", "same"], [0.05, 0.15, 0.80], [0.75, 0.10, 0.15]),
}
# As many made-up pairs stand for these expectations, beside the real ones.
EXPECTED_PAIRS = 50


def _agreement(a: str, b: str) -> Column:
    """0 if the values differ, 1 if one is missing, 2 if they are the same."""
    return F.when(F.col(a).isNull() | F.col(b).isNull(), 1).when(F.col(a) == F.col(b), 2).otherwise(0)


def account_profiles(accounts: DataFrame) -> DataFrame:
    """Accounts with a name and email, made comparable: words of the name
    without accents, in order of the alphabet; letters and digits of the email
    before its @ or +; the least user_id stands for accounts equal in all."""
    email = clean_label("email")
    words = F.array_sort(F.array_distinct(tokens(F.translate(F.lower("display_name"), ACCENTED, PLAIN))))
    local = F.regexp_replace(F.translate(F.regexp_extract(email, r"^([^@+]+)[^@]*@", 1), ACCENTED, PLAIN), r"[^\p{L}\p{N}]", "")
    return (accounts.select("user_id", email.alias("address"), local.alias("local"), words.alias("words"), F.array_join(words, " ").alias("name"),
                            F.when(F.col("birth_year").between(1901, F.year("signup_ts")), F.col("birth_year")).alias("birth_year"),
                            F.upper(clean_label("country")).alias("country"))
            .filter("user_id is not null and local <> '' and name <> ''")
            .groupBy("address", "local", "words", "name", "birth_year", "country").agg(F.min("user_id").alias("user_id")))


def similar_accounts(profiles: DataFrame) -> DataFrame:
    """Pairs of profiles whose emails are the same before the @, or are so
    after one character at most is taken out of each, and whose names share a
    word.

    Profiles that differ only after the @ are each paired with the one of
    least user_id, which alone is compared with others.  So a name and email
    that very many accounts use do not make pairs of them all.
    """
    alike = ["local", "name", "birth_year", "country"]
    heads = profiles.groupBy(*alike).agg(F.min("user_id").alias("user_id"), F.min_by("address", "user_id").alias("address"), F.first("words").alias("words")).checkpoint()
    same = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in alike]
    followers = profiles.alias("a").join(heads.alias("b"), [*same, F.col("a.user_id") > F.col("b.user_id")])

    # Emails within one typo of each other have a shortened form in common.
    shortened = F.when(F.length("local") <= LONGEST_LOCAL, F.transform(
        F.sequence(F.lit(1), F.length("local")), lambda i: F.concat(F.substring("local", F.lit(1), i - 1), F.substring("local", i + 1, F.length("local")))))
    forms = F.array_distinct(F.concat(F.array("local"), F.coalesce(shortened, F.array().cast("array<string>"))))
    filed = (heads.select("user_id", "words", F.explode(forms).alias("form")).select("user_id", "form", F.explode("words").alias("word"))
             .select("user_id", F.xxhash64("form", "word").alias("filed")))
    met = (filed.alias("x").join(filed.alias("y"), (F.col("x.filed") == F.col("y.filed")) & (F.col("x.user_id") > F.col("y.user_id")))
           .select(F.col("x.user_id").alias("one"), F.col("y.user_id").alias("other")).distinct())
    compared = (met.join(heads.alias("a"), F.col("one") == F.col("a.user_id")).join(heads.alias("b"), F.col("other") == F.col("b.user_id")))

    def evidence(pairs: DataFrame) -> DataFrame:
        typos = F.levenshtein(F.col("a.name"), F.col("b.name"), 2)
        return pairs.filter("a.address <> b.address").select(
            F.col("a.user_id").alias("user_id"), F.col("b.user_id").alias("same_as"),
            F.when(F.col("a.name") == F.col("b.name"), 2).when(typos >= 0, 1).otherwise(0).alias("name"),
            (F.col("a.local") == F.col("b.local")).cast("int").alias("email"),
            _agreement("a.birth_year", "b.birth_year").alias("birth_year"), _agreement("a.country", "b.country").alias("country"))

    return evidence(followers).unionByName(evidence(compared))


def learn_chances(outcomes: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """The chance of each row of ``outcomes`` to come from pairs of one person.

    Expectation maximization finds how often each outcome occurs among pairs
    of one person and of two, taking the kinds of evidence as independent,
    from how often (``counts``) they occur together.
    """
    start = [np.array([same, two]) for _, same, two in EVIDENCE.values()]
    tables, share = start, np.array([0.5, 0.5])
    for _ in range(rounds):
        likely = share[:, None] * np.prod([t[:, outcomes[:, i]] for i, t in enumerate(tables)], axis=0)
        chance = likely / likely.sum(axis=0)
        weight = chance * counts
        share = (weight.sum(axis=1) + EXPECTED_PAIRS / 2) / (counts.sum() + EXPECTED_PAIRS)
        tables = [np.array([np.bincount(outcomes[:, i], w, t.shape[1]) for w in weight]) + EXPECTED_PAIRS * t for i, t in enumerate(start)]
        tables = [t / t.sum(axis=1, keepdims=True) for t in tables]
    return chance[0]


def probable_same_person_from(accounts: DataFrame, least_chance: float = 0.5) -> DataFrame:
    """Pairs of accounts that belong to one person with ``least_chance`` or more.

    Returns user_id, same_as (the account of lower user_id), p_same and what
    the two have in common, in words.  Accounts with equal emails are not listed, as nothing needs to be
    guessed there, nor are links that follow from others of the same name and
    email.  Accounts without a name or a valid email have no row.
    """
    spark = accounts.sparkSession
    shared_dir(spark)
    pairs = similar_accounts(account_profiles(accounts).checkpoint()).checkpoint()
    kinds = list(EVIDENCE)
    seen = pairs.groupBy(*kinds).count().collect()  # 54 combinations at most
    if not seen:
        return pairs.select("user_id", "same_as", F.lit(0.0).alias("p_same"), *[F.lit("").alias(k) for k in kinds])
    outcomes = np.array([[r[k] for k in kinds] for r in seen])
    chances = learn_chances(outcomes, np.array([r["count"] for r in seen]))
    learned = spark.createDataFrame([(*map(int, o), float(p)) for o, p in zip(outcomes, chances, strict=True)],
                                    ", ".join(f"{k} int" for k in kinds) + ", p_same double")
    named = [F.array(*map(F.lit, EVIDENCE[k][0]))[F.col(k)].alias(k) for k in kinds]
    return pairs.join(F.broadcast(learned), kinds).filter(F.col("p_same") >= least_chance).select("user_id", "same_as", "p_same", *named)


def probable_same_person(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts with similar, not equal, names and emails that are probably one person's."""
    return probable_same_person_from(read_table(spark, folder, "accounts"))
