"""All credentials here are made up for the tests."""

import re
import time

from tests.llm.rows import ODD_TEXTS, documents
from tourwise.llm import secrets


def plain(text):
    found = [("assign", *m.span()) for m in re.finditer(r"""((?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY]))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text) if len(m[2]) >= 8]
    found += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return sorted(found, key=lambda x: (x[1], secrets.KINDS.index(x[0])))


TEXTS = ['api_key = "abcd1234efgh"', "password: short", "Token=tokentoken=12345678 PASSWD = 'a.b-c/d+e='", "Key toKen:12345678", "AKIAABCDEFGHIJKL AKIASHORT AKIAAKIA1234567890",
         "é" * 5 + "0123456789abcdef" * 3 + "x" + "f" * 31, "secret\t= 123456789", "secret secret=12345678secret=87654321", "apikey=" + "0a" * 20]


def test_plain_patterns(spark):
    texts = [*ODD_TEXTS, *TEXTS]
    found = secrets.find_secrets(documents(spark, texts)).collect()
    assert {row.doc_id: [tuple(s) for s in row.spans if s.kind != "named"] for row in found} == {k: plain(t or "") for k, t in enumerate(texts)}


def named(text):
    return [text[start:end] for start, end in sorted(secrets.named_secrets(text))]


def test_literals_are_scored_by_the_names_they_reach():
    assert named('db_pwd = "Tr0ub4dor&3xyz"') == ["Tr0ub4dor&3xyz"]
    assert named('{"clientSecret": "q8Zt-41mPx!7", "title": "q8Zt-41mPx!7a"}') == ["q8Zt-41mPx!7"]
    assert named('x = "q8Zt-41mPx!7"\ny = x\ncfg.password = y\n') == ["q8Zt-41mPx!7"]
    assert named('password = late\nlate = "q8Zt-41mPx!7"\n') == ["q8Zt-41mPx!7"]
    assert named('password = "changeme"\nsecret: ${VAULT}\ntoken = None\ncolour = "q8Zt-41mPx!7"') == []
    assert named("a = b\nb = a\npassword = a") == []


def test_values_of_letters_and_passphrases():
    assert named("DB_PWD=correcthorsebattery\nHOST=correcthorsebatteries") == ["correcthorsebattery"]
    assert named("pwd = other\nother = correcthorsebattery") == ["correcthorsebattery"]
    assert named("db_pwd = alphabetical\nalphabetical = db_pwd") == []
    assert named('passphrase = "correct horse battery staple"\ntitle = "correct horse battery staples"') == ["correct horse battery staple"]
    assert secrets.redact("DB_PWD=correcthorsebattery") == "DB_PWD=[secret]"


def test_aligned_and_typed_assignments():
    assert named(f'db_pwd{" " * 15}={" " * 15}"Tr0ub4dor&3xyz"') == ["Tr0ub4dor&3xyz"]
    assert named("very_long_" * 40 + 'db_pwd = "Tr0ub4dor&3xyz"') == named("db_pwd_" + "very_long_" * 40 + '= "Tr0ub4dor&3xyz"') == ["Tr0ub4dor&3xyz"]
    assert named('title: str = "Quarterly-report-2024"\ndb_pwd: str = "Tr0ub4dor&3xyz"\ndef connect(password: str): ...') == ["Tr0ub4dor&3xyz"]
    assert named('db_pwd: Optional[str] | None = "Tr0ub4dor&3xyz"; const clientSecret?: string = `q8Zt-41mPx!7`') == ["Tr0ub4dor&3xyz", "q8Zt-41mPx!7"]
    assert named("db_pwd = \"\"\"Tr0ub4dor&3xyz\"\"\"\napi_secret := '''q8Zt-41mPx!7'''") == ["Tr0ub4dor&3xyz", "q8Zt-41mPx!7"]
    assert named("user: somebody, password=Tr0ub4dor&3xyz") == named("login: password = Tr0ub4dor&3xyz") == ["Tr0ub4dor&3xyz"]


def test_long_texts_take_linear_time():
    start = time.perf_counter()
    for text in ("a" * 400_000, "a=" * 200_000, '"' * 400_000, "a = b\n" * 50_000, "password " * 50_000, "x" * 200_000 + "=" * 200_000,
                 "a" + " " * 200_000 + "=" + " " * 200_000, ("a!" + " " * 50 + "=") * 8000, 'a=\"\"\"' * 80_000, "a=`" * 130_000, "a: b[" * 80_000, "a: b | " * 60_000):
        secrets.secrets(text)
    assert time.perf_counter() - start < 20


def test_masked_texts_hold_no_secret(spark):
    docs = documents(spark, [*ODD_TEXTS, *TEXTS, 'x = "q8Zt-41mPx!7"; password = x'])
    clean = secrets.redact_secrets(docs)
    assert clean.columns == docs.columns
    after = {row.doc_id: row for row in clean.collect()}
    for row in docs.collect():
        assert not secrets.secrets(after[row.doc_id].text)
        if not secrets.secrets(row.text):
            assert after[row.doc_id].text == row.text
    assert secrets.redact('api_key = "abcd1234efgh" end') == 'api_key = "[secret]" end'
    assert secrets.redact_secrets(docs.limit(0)).count() == 0
