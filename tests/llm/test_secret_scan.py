"""Test secret scanning against a Python regex reference and on small code snippets.

All credentials in this module are fake test data.
"""

import hashlib
import re
import time

import pytest

from panelkit.llm import queries
from panelkit.llm.assignments import find_secret_literals
from panelkit.llm.secret_scan import find_secrets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    read_input_as_pandas,
    collect_sorted_by_doc_id,
    random_concatenations,
    listed,
)

SECRET_ASSIGNMENT_PATTERN = re.compile(
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)


def base_spans(text):
    spans = [
        *(
            ("assign", *match.span())
            for match in SECRET_ASSIGNMENT_PATTERN.finditer(text)
            if len(match[2]) >= 6
        ),
        *(
            ("access", *match.span())
            for match in re.finditer("AKIA[A-Z0-9]+", text)
            if len(match[0]) >= 20
        ),
        *(
            ("hex", *match.span())
            for match in re.finditer("[0-9a-f]+", text)
            if len(match[0]) >= 24
        ),
    ]
    return sorted(spans, key=lambda span: span[1])


def test_base_spans_match_regex_reference_including_edge_cases(spark):
    fragments = [
        "Token",
        "api_key",
        "ſecret",
        "PASSWD",
        *"=: \"'\n😀",
        "AKIA",
        "ABCD1234",
        "0123456789ab",
        "ab",
        "x",
    ]
    texts = [
        *random_concatenations(fragments, 4000),
        *EDGE_CASE_TEXTS,
        "token=abcdef " * 20_000,
    ]
    rows = collect_sorted_by_doc_id(
        find_secrets(documents(spark, texts, spans=texts, hit=texts, literals=texts))
    )
    assert [list(map(tuple, row.base_spans)) for row in rows] == [
        base_spans(text or "") for text in texts
    ]
    assert [row.text for row in rows] == texts and all(
        set(row.base_spans) <= set(row.spans) for row in rows
    )
    assert find_secrets(documents(spark, [])).collect() == []


def test_literals_are_added_unless_covered_by_base_span(spark):
    text = "é = 1\nseed = 'k3!Lm9 zq'\ntoken = 'abc123xyz'\ndb_pwd = seed"
    first, second = find_secrets(
        documents(spark, [text, text], doc_id=[None, None])
    ).collect()
    assert first == second and listed(first.spans) == "literal:14:23,assign:25:43"
    assert [(literal.name, literal.target) for literal in first.literals] == [
        ("seed", "db_pwd"),
        ("token", "token"),
    ]


@pytest.mark.parametrize(
    ("source", "secrets"),
    [
        ('a = "Zx9"\nb = a + "Qw7!"\nc = b\nself.dbPassword = c', ["Zx9", "Qw7!"]),
        ('part = "n0t-u5ed"\npart = "r3al-v4lue"\nsecret = f"{part}"', ["r3al-v4lue"]),
        ('part = "n0t-u5ed"\npart = load()\nsecret = part', []),
        ('const apiKey: string = `tq81-zzk4`; let n = "plain text"', ["tq81-zzk4"]),
        ("BASE=p4ss-w0rd\nexport AUTH_TOKEN=${BASE}", ["p4ss-w0rd"]),
        ('{"user": "someone", "client_secret": "a b\\"c d9"}', ['a b\\"c d9']),
        (
            "db:\n  host: db01.example.com\n  passphrase: c0rrect#horse",
            ["c0rrect#horse"],
        ),
        ("$x = 'q7w8e9'; $config['pwd'] = $x . 'r1t2';", ["q7w8e9", "r1t2"]),
        (
            '<add key="SigningKey" value="m4n5b6v7"/><password>h8j9k0l1</password>',
            ["m4n5b6v7", "h8j9k0l1"],
        ),
        (
            '#define MASTER_KEY "u1i2o3p4"\ndefine("DB_PASSWORD", "z5x6c7v8");',
            ["u1i2o3p4", "z5x6c7v8"],
        ),
        (
            'run --password s3same77 --conn="Server=x;Pwd=op3n-up;"',
            ["s3same77", "op3n-up"],
        ),
        ("https://example.com/?page=2&access_token=f00b4r99&x=1", ["f00b4r99"]),
        (
            'var dbPwd string = "g0-l4ng!"\nchar auth[16] = "c-4rr4y!";',
            ["g0-l4ng!", "c-4rr4y!"],
        ),
        (
            "env:\n  - name: DB_PASSWORD\n    value: k8-v4lue\n  - name: PORT\n    value: 543210",
            ["k8-v4lue"],
        ),
        ('[{"name": "API_KEY", "value": "j5on-v4l"}]', ["j5on-v4l"]),
        ('secret = (\n    "fir5t-"\n    "5econd"\n)\n"not this"', ["fir5t-", "5econd"]),
        (
            "tls:\n  private_key: |\n    bGluZTE\n    bGluZTI\n  port: 443443",
            ["bGluZTE\n    bGluZTI"],
        ),
        ("PGPASSWORD='s3 cr!t' psql", ["s3 cr!t"]),
        (
            'password: Optional[str] = "0pt-i0nal"\npwd: str | None="uni0n-v4l"',
            ["0pt-i0nal", "uni0n-v4l"],
        ),
        (
            'const PWD: &\'static str = "ru5t-v4l"; let auth = String::from("fr0m-v4l");',
            ["ru5t-v4l", "fr0m-v4l"],
        ),
        (
            "var pwd []byte = []byte(\"by7e-v4l\")\nDECLARE @pwd VARCHAR(20) = N'5ql-v4lue'",
            ["by7e-v4l", "5ql-v4lue"],
        ),
        ('password, user = "7up-le01", "someone1"', ["7up-le01"]),
        ('const [user, pwd] = ["n0t-th1s", "d3-5truct"]', ["d3-5truct"]),
        (
            'connect(host, password="kw-4rg01", port=5432)\nf(user="someone1", pwd="kw-4rg02")',
            ["kw-4rg01", "kw-4rg02"],
        ),
        (
            'String pwd =\n    "n3xt-l1ne"\n    + "m0re";\npassphrase:\n  b3low-k3y',
            ["n3xt-l1ne", "m0re", "b3low-k3y"],
        ),
        (
            'a = "p4rt"\na += "-tw0"\nx = pwd = a\nNote: passwd = "in-pr0se"',
            ["p4rt", "-tw0", "in-pr0se"],
        ),
        ("run: DB_PWD=1nl1ne-x\nconfig: pwd: n35ted-x", ["1nl1ne-x", "n35ted-x"]),
        ('credentials = {"user": "someone1", "pwd": "1n-d1ct!"}', ["1n-d1ct!"]),
        (
            'def check(password):\n    """Tell if it is 100% right."""\nclass Token:\n    """One of 12."""',
            [],
        ),
        (
            'def f(password: str, host = "localhost1"): pass\nPASSWORD=\nUSER=someone1',
            [],
        ),
        (
            'password = os.environ["PW"]\nsecret = $FROM_VAULT\ntoken = "${CI_TOKEN_2}"',
            [],
        ),
        (
            'password_file = "/etc/pw.txt"\npassword = "xxxxxxxx"\nsecret = "<your secret>"\npwd = "a1"',
            [],
        ),
        (
            'The secret: everybody knows. if token == "abc123def": bypass = "abc123def"',
            [],
        ),
    ],
)
def test_literals_are_scored_by_assignment_target_name(source, secrets):
    assert [
        source[literal["start"] : literal["end"]]
        for literal in find_secret_literals(source, 0.5)
    ] == secrets


def test_repeated_self_concatenation_avoids_exponential_growth():
    source = 'a = "k9"\n' + "a = a + a\n" * 20_000 + "password = a"
    assert [literal["start"] for literal in find_secret_literals(source, 0.5)] == [5]


@pytest.mark.parametrize(
    "piece",
    [
        "a=",
        "a:",
        "a: ",
        "a, ",
        "a = [",
        'a="',
        "a='a' ",
        "a: b[",
        "a=`",
        "a:|\n ",
        "--a ",
        "<a>",
        " ",
        "]",
    ],
)
def test_scan_time_is_linear_on_very_long_lines(piece):
    for prefix, suffix in [("", ""), ("x = (", ' = "y"'), ("x = 'y'", '"')]:
        start_time = time.process_time()
        list(find_secret_literals(prefix + piece * 20_000 + suffix, 0.5))
        assert time.process_time() - start_time < 2


def test_parser_returns_valid_spans_on_fuzzed_input():
    fragments = [
        *"=:,\"'`([{}]) \n|+\\$<>",
        " = ",
        "pwd",
        "a1b2c3",
        "name",
        "value",
        "string",
        "--",
    ]
    for text in random_concatenations(fragments, 20_000, most=20):
        assert all(
            0 <= literal["start"] < literal["end"] <= len(text)
            for literal in find_secret_literals(text, 0.1, 1)
        )


def test_min_value_length_is_configurable():
    assert [
        len(list(find_secret_literals('pwd = "a1!"', 0.5, min_length)))
        for min_length in (3, 4)
    ] == [1, 0]


def test_query_reports_every_document(spark, sample_dir):
    expected = list(
        map(base_spans, read_input_as_pandas(sample_dir).sort_values("doc_id").text)
    )
    rows = collect_sorted_by_doc_id(queries.secret_spans(spark, sample_dir))
    assert [row.base_sha256 for row in rows] == [
        hashlib.sha256(listed(spans).encode()).hexdigest() for spans in expected
    ]
    assert [row.n_assign + row.n_access + row.n_hex for row in rows] == list(
        map(len, expected)
    ) and any(expected)
    assert [row.spans for row in rows] == list(map(listed, expected))
