import datetime as dt
import random

from kestrel.plans import people
from kestrel.sources.tables import ACCOUNTS, read_table


def with_typo(text, draw):
    i = draw.randrange(len(text))
    return draw.choice([text[:i] + text[i + 1:], text[:i] + draw.choice("aeioklm") + text[i:], text[:i] + draw.choice("aeioklm") + text[i + 1:]])


def test_second_accounts_are_found(spark, sf01):
    """Second accounts are made up from real rows, with typos, another
    provider, swapped names and missing years; others must not be linked."""
    draw = random.Random(3)
    rows = [r for r in read_table(spark, sf01, "accounts").collect() if r.email and len(r.display_name) < 40]
    planted, made = {}, []
    for r in draw.sample(rows, 300):
        local, domain = r.email.strip().split("@")
        first, *rest = r.display_name.split(" ")
        kind = draw.randrange(3)
        email = f"{local}@elsewhere.example" if kind == 0 else f"{with_typo(local, draw)}@{domain}"
        name = " ".join([*rest, first]) if kind == 1 else " ".join([first, *rest[:-1], with_typo(rest[-1], draw)]) if kind == 2 and rest else r.display_name
        user = r.user_id + 10**12
        planted[user] = r.user_id
        made.append((user, email.upper() if draw.random() < 0.2 else email, name, r.country, r.signup_ts, "free", draw.choice([r.birth_year, r.birth_year, None]), None))
    both = read_table(spark, sf01, "accounts").unionByName(spark.createDataFrame(made, ACCOUNTS))
    got = {(r.user_id, r.same_as) for r in people.probable_same_person_from(both).collect()}
    right = got & set(planted.items())
    assert len(right) >= 0.9 * len(planted)
    assert len(right) >= 0.95 * len(got)


def test_many_accounts_of_one_name_and_odd_rows(spark):
    # Made-up accounts: one name and mailbox at 3,000 providers, and rows with missing or useless values.
    at = dt.datetime(2024, 1, 1)
    shared = [(i, f"info@shop{i}.example", "Info Desk", "DE", at, "free", 1980, []) for i in range(3000)]
    odd = [(None, "a@b.example", "A B", None, at, None, None, None), (5001, None, "Info Desk", "DE", at, None, 1980, None),
           (5002, "@", "Info Desk", "DE", at, None, 1980, None), (5003, "info@x.example", None, "DE", None, None, 3000, None),
           (5004, "i" * 5000 + "@x.example", "Info " * 2000, "DE", at, None, 1980, None), (7, "info@shop7.example", "Info Desk", "DE", at, "free", 1980, [])]
    got = people.probable_same_person_from(spark.createDataFrame(shared + odd, ACCOUNTS)).collect()
    assert sorted((r.user_id, r.same_as) for r in got) == [(i, 0) for i in range(1, 3000)]
    assert people.probable_same_person_from(spark.createDataFrame([], ACCOUNTS)).collect() == []
