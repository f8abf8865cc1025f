import random
import re

from pyspark.sql import Observation
from pyspark.sql import functions as F

from tessera.llm.secrets import CANDIDATE, candidates, scan_secrets


def test_findings_on_held_out_documents(spark):
    spark.range(3).observe(Observation(), F.count("*").alias("n")).collect()  # must not keep the forest from scoring
    rng = random.Random(21)
    word = lambda: "".join(rng.choices("aeioubdgklmnrst", k=rng.randint(2, 8)))
    code = lambda chars, n: "0" + "".join(rng.choices(chars, k=n))
    rows, truth = [], {}
    for i in range(300):
        # Invented keys, and harmless strings of similar length.
        secret = i % 2 == 0
        value = code("0123456789abcdef", 39) if secret else rng.choice(
            [code("0123456789", 15), f"news-article-{code('0123456789', 5)}", code("0123456789abcdef", 39)])
        lead = rng.choice(["token = \"", "password: '", "api_key="]) if secret else rng.choice(["commit ", "order number ", "/img/"])
        text = f"é {word()} {word()}\n{lead}{value}\" {word()}"
        rows.append((i, text, "x"))
        truth[i] = secret
    rows += [(1000, None, "x"), (1001, "", "x"), (1002, "a" * 200_000, "x"), rows[0], (None, "none here", "x"),
             (1003, "0123456789abcdef0 0123456789abcdef1", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, value string")
    starts = {i: re.search(CANDIDATE, t).start() for i, t, _ in rows[:300]}
    labels = spark.createDataFrame([(i, starts[i], truth[i]) for i in range(150)], "doc_id long, start long, is_secret boolean")
    found = scan_secrets(docs, labels).collect()
    assert len(found) == 302
    texts = {i: t for i, t, _ in rows}
    assert all(texts[r.doc_id][r.start:r.end] == r.value for r in found)
    held_out = [r for r in found if 150 <= r.doc_id < 300]
    assert sum(r.is_secret == truth[r.doc_id] for r in held_out) >= 0.97 * len(held_out)
    assert scan_secrets(docs.limit(0), labels).count() == 0
    assert all(r.is_secret for r in scan_secrets(docs, labels.limit(0)).collect())


def test_values_of_secret_like_names_are_candidates(spark):
    # Invented credentials.
    cases = [("password: ", "hu!2"), ("DB_PASSWORD=", "a.b:c@d!"), ('client_secret = "', "correct horse battery"),
             ("AWS2_SECRET_ACCESS_KEY=", "short!"), ("Authorization: Bearer ", "ab.cd"), ("the password is ", "swordfish"),
             ("é api_key=", "0123456789abcdef"), ("secret password: ", "x1"), ("key ", "abcdefghIJKLmnopqrst")]
    rows = [(i, f'{lead}{value}" and more') for i, (lead, value) in enumerate(cases)]
    found = {(r.doc_id, r.start, r.value): r for r in candidates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, (lead, value) in enumerate(cases):
        assert (i, len(lead), value) in found, (lead, [k for k in found if k[0] == i])
        assert found[i, len(lead), value].before.endswith(lead[-8:])
