"""Every credential below is made up for the tests."""

import argparse
import ast
import asyncio
import http
import logging
import os
import random
import re
import socket
import ssl
import string
import tarfile
import unittest

from enrichkit.llm.credentials import find_secrets, known_secrets, labelled_samples, redact, secrets_in, train
from tests.llm.corpus import documents, mixed_texts

# Names from the standard library, as ordinary identifiers.
NAMES = sorted({name for module in (argparse, ast, asyncio, http, logging, os, socket, ssl, string, tarfile, unittest) for name in dir(module)}
               | {name for kind in (argparse.ArgumentParser, tarfile.TarFile, unittest.TestCase, logging.Logger) for name in dir(kind)})


def random_string(draw, alphabet=string.ascii_letters + string.digits, length=32):
    return "".join(draw.choice(alphabet) for _ in range(length))


def plain_search(text):
    """The known forms, matched as they are described and filtered afterwards."""
    found = []
    keys = "|".join("".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in k) for k in ("password", "passwd", "secret", "token"))
    assign = rf"""({keys}|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found += [(m.start(), 0, m.end()) for m in re.finditer(assign, text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found)


def test_known_forms_equal_a_plain_search():
    draw = random.Random(1)
    parts = ["password", "PassWd", "ſecret=abcdefg", "secret", "api_KEY", "apikey", "token", "=", ": ", "'", '"', " ", "abc", "AKIA", "AKIA" * 5,
             "0123456789abcdef", "deadbeef00", "x.y/z", "é", "\n", "ABCDEFGHIJKLMNOPQRST"]
    for _ in range(5000):
        text = "".join(draw.choice(parts) for _ in range(draw.randrange(12)))
        assert [(s, ("assign", "access", "hex").index(k), e) for s, k, e in known_secrets(text)] == plain_search(text), text


def test_held_out_accuracy_of_the_character_models(spark):
    draw = random.Random(2)
    samples = [(random_string(draw), True) for _ in range(300)] + [(" ".join(NAMES[::2]), False)]
    model = train(spark.createDataFrame(samples + [(None, True), ("x", None)], "sample string, random boolean"))
    texts = [t for _, t in mixed_texts()[:150]]
    model_of_texts = train(labelled_samples(documents(spark, mixed_texts())))
    for trained in (model, model_of_texts):
        strings = [random_string(draw) for _ in range(500)] + [random_string(draw, string.ascii_letters, 40) for _ in range(200)]
        caught = sum(bool([s for s in secrets_in(f"see {s} there", trained) if s[1] == "random"]) for s in strings)
        assert caught > 0.97 * len(strings)
    wrong = [text[s:e] for text in texts for s, k, e in secrets_in(text or "", model_of_texts) if k == "random"]
    assert len(wrong) <= 1, wrong
    held_out = [name for name in NAMES[1::2] if len(name) >= 16]
    for trained in (model, model_of_texts):
        wrong = [name for name in held_out if secrets_in(name, trained)]
        assert len(held_out) > 100 and len(wrong) <= 0.02 * len(held_out), wrong
    for ordinary in ("getUserAccountByIdentifier", "MAXIMUM_CONNECTION_TIMEOUT", "src/main/java/org/apache/spark", "-" * 28, "=" * 60):
        assert not secrets_in(ordinary, model_of_texts), ordinary


def test_findings_and_redaction(spark):
    draw = random.Random(3)
    model = train(spark.createDataFrame([(" ".join(NAMES), False)], "sample string, random boolean"))
    odd = random_string(draw, length=40)
    rows = [(1, f"é password=abcdef1 and {odd}."), (2, None), (None, ""), (2, None)]
    got = sorted(((r.doc_id, [(s.kind, s.start, s.end) for s in r.secrets]) for r in find_secrets(documents(spark, rows), model).collect()), key=str)
    assert got == sorted([(1, [("assign", 2, 18), ("random", 23, 63)]), (2, []), (2, []), (None, [])], key=str)
    clean = redact(documents(spark, rows), model)
    assert clean.schema == documents(spark, rows).schema
    assert sorted((r.text for r in clean.collect()), key=str) == sorted(["é [SECRET] and [SECRET].", None, "", None], key=str)
    nothing = train(labelled_samples(documents(spark, [])))
    assert find_secrets(documents(spark, []), nothing).count() == 0
