import re

from suara.llm.secret_scan import assigned_literals, scan_secrets, scan_text
from tests.llm.texts import ODD, by_id, documents

# All credentials here are made up for the tests.
RANDOM = "q9Zr7Lk2Vw8x"


def literals(text):
    return [(text[s["start"] : s["end"]], s["name"]) for s in scan_text(text) if s["kind"] == "literal"]


def kinds(text):
    return [(s["kind"], text[s["start"] : s["end"]]) for s in scan_text(text) if s["kind"] != "literal"]


def test_patterns():
    assert kinds("é PassWord' : \"abcdefgh\"") == [("assign", "PassWord' : \"abcdefgh")]
    assert kinds("API_KEY=1234567 apikey=12345678") == [("assign", "apikey=12345678")]
    # A match that is too short still takes its words away from later ones.
    assert kinds("token: token: abcdefghij") == []
    # The Kelvin sign and the long s are no letters of the telling words.
    assert kinds("toKen=abcdefghij paſſword=abcdefghij") == []
    assert kinds("AKIA" + "A" * 11) == [] and kinds("xAKIA" + "0" * 12) == [("access", "AKIA" + "0" * 12)]
    assert kinds("a" * 31 + "g" + "b" * 33) == [("hex", "b" * 33)]
    assert kinds("secret=" + "0" * 32) == [("assign", "secret=" + "0" * 32), ("hex", "0" * 32)]


def test_patterns_equal_plain_search():
    """Every piece of a small grammar, against the patterns applied one by one."""
    pieces = ["token", "Secret", '"', " ", "=", ":", "abcd", "12345678", "AKIA", "AKIA" + "Z" * 12, "f" * 20, "\n", "ü"]
    assign = re.compile(r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    state = 1
    for _ in range(3000):
        text = ""
        for _ in range(12):
            state = state * 48271 % 2147483647
            text += pieces[state % len(pieces)]
        expected = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 8]
        expected += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
        expected += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
        order = ["assign", "access", "hex"]
        found = [(s["start"], order.index(s["kind"]), s["end"]) for s in scan_text(text) if s["kind"] in order]
        assert found == sorted(expected)


def test_literals_of_sensitive_names():
    for line in (
        f'db_pwd = "{RANDOM}"', f'{{"dbPwd": "{RANDOM}"}}', f"export DB_PWD={RANDOM}", f"pwd: {RANDOM}",
        f"pwd: str = '{RANDOM}'", f"config['pwd'] = '{RANDOM}'", f'"pwd" => "{RANDOM}"', f"encryptionKey := `{RANDOM}`",
    ):
        assert [value for value, _ in literals(line)] == [RANDOM], line


def test_constants_are_followed():
    assert literals(f'a = "{RANDOM}"\nb = a\nauth_salt = b') == [(RANDOM, "auth_salt")]
    assert literals(f'BASE={RANDOM}\nPWD="x"\nDB_PWD=${{BASE}}') == [(RANDOM, "DB_PWD")]
    assert literals(f'a = "{RANDOM}"\npwd = "{RANDOM[::-1]}" + a') == [(RANDOM, "pwd"), (RANDOM[::-1], "pwd")]
    assert literals(f'a = "{RANDOM}"\ntitle = a') == []
    # Names that refer to themselves again and again stay cheap.
    assert len(assigned_literals('a = "zq81"\n' + "a = a + a\n" * 5000 + "pwd = a")) == 1


def test_harmless_values():
    for line in (
        'pwd = "changeme"', 'pwd = "<your password>"', "pwd = getpass.getpass()", 'pwd = os.environ["DB_PWD"]',
        f'pwd_file = "{RANDOM}"', f'title = "{RANDOM}"', "He gave the key: never look back", 'pwd = ""', f"if pwd == '{RANDOM}'",
        "http://example.org/a?b=c", "==== : ==== :", "pwd = None",
    ):
        assert literals(line) == [], line


def test_whole_tables(spark):
    rows = documents(spark, [*ODD, f"ü token={RANDOM}", f"ü token={RANDOM}"]).withColumnRenamed("lang", "Spans")
    found = by_id(scan_secrets(rows))
    assert all(found[i].spans == [] for i in range(6)) and "Spans" not in found[0].asDict()
    assert [(s.kind, s.start, s.end) for s in found[7].spans] == [("assign", 2, 20)] and found[6].spans == found[7].spans
    assert scan_secrets(rows.limit(0)).count() == 0
