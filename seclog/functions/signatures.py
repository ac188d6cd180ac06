"""Web-attack signature families and the two classifier precedences.

A family matches a request when the request text contains any of the family's
literals. Matching is case-sensitive and works on the text as received: no URL
decoding, no regular expressions, every character literal (``?``, ``.``,
``*``, ``%`` and backslash included). NULL or empty text matches nothing.

Each family becomes one boolean expression (an OR of ``contains``), so the
whole classifier is evaluated by generated JVM code with short-circuiting; no
Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NOTHING = "Nothing"

# Signature literals per family, exactly as the detectors define them.
COMMAND_EXEC = [
    "|id",
    "|cat /etc/passwd#",
    "'|'ld",
    '"|"ld',
    "';cat /etc/passwd;'",
    '";cat /etc/passwd;"',
    "||cat /etc/passwd",
    "'&dir&'",
    '"&dir&"',
    "|ping -n 20 127.0.0.1||x",
    "`ping -c 20 127.0.0.1`",
    "&ping -n 20 127.0.0.1&",
    "|ping -c 20 127.0.0.1||x",
]
FILE_INCLUSION = [
    "\\..\\..\\..\\..\\..\\..\\..\\..",
    "/../../../../../../",
    "\\\\..\\\\..\\\\..\\\\..\\\\..\\\\..\\\\..\\\\..\\\\",
    "/\\..\\..\\..\\..\\",
    "/????/????/????/????/????/????/????/????",
    "/..??..??..??..??..??..",
    "/..?..?..?..?..?..?..?.",
    "./././././././././././././././.",
    "boot.ini",
    "win.ini",
    "/windows/win.ini",
    "/etc/passwd",
    "/WEB-INF/web.xml",
    "//../....//....//WEB-INF/web.xml",
]
PATH_SCAN = [
    ".mdb",
    "cmd.exe",
    "fuck.php",
    "fck_select.html",
    "cao.php",
    "inc.asp.bak",
    "ydxzdate.asa",
    "1.asp.asa",
    "a.asp;(1).jpg",
    "360.aspx",
    "6qv4myup.aspx",
    "DataShop).aspx",
    "admin_.aspx",
    "CEO.jsp",
    "admin/go.jsp",
    "install/install.jsp",
    "readme.txt",
]
SQL_INJECTION = [
    "user()",
    '"',
    "'",
    "--",
    "/*",
    "/*!",
    "';",
    "-1' or",
    "-1 or",
    "order by",
    "b/**/y",
    "/*!by*/",
    "IF(SUBSTR(@@version",
    "and sleep(",
    "' and sleep(",
    "waitfor delay '",
    "@@version",
    "having 1=1--",
    "' and",
    "' || '' || '",
    "' exec master..xp_cmdshell 'vol'--",
]
STRUTS2: list[str] = []
FUZZING = [
    ")))))))))))",
]
XSS = [
    '">',
    '"><script>',
    "</textArea><script>",
    ";//",
    "alert%281%29",
    "alert(1)",
    "alert(",
    "confirm(",
    "confirm%281%29",
    "prompt(",
    "prompt%281%29",
    "onMouseOver",
    "document.location",
    "document%2elocation%3d1",
    "document.title=",
    "document%2etitle%3d1",
    "<a>",
    "<script>alert(1)</script>",
    '<?xml version="1.0" encoding="utf-8"?>',
    "<xxx>",
    "--><",
]

# Family key -> literals, in the families' natural listing order.
FAMILIES: dict[str, list[str]] = {
    "command_exec": COMMAND_EXEC,
    "file_inclusion": FILE_INCLUSION,
    "path_scan": PATH_SCAN,
    "sql_injection": SQL_INJECTION,
    "struts2": STRUTS2,
    "fuzzing": FUZZING,
    "xss": XSS,
}

# Precedence of the streaming detector: the first matching family wins.
STREAM_ORDER = ["xss", "fuzzing", "struts2", "sql_injection", "path_scan", "file_inclusion",
                "command_exec"]
# Precedence of the batch report: the first matching family wins.
BATCH_ORDER = ["sql_injection", "command_exec", "file_inclusion", "path_scan", "struts2",
               "fuzzing", "xss"]

# Human-readable labels for each family, and for brute-force logins, as the
# original warehouse tables spell them; an optional label map for consumers
# that expect those names.
WAREHOUSE_LABELS = {
    "command_exec": "Web层攻击-命令执行漏洞",
    "file_inclusion": "Web层攻击-文件包含漏洞",
    "path_scan": "Web层攻击-路径扫描",
    "sql_injection": "Web层攻击-SQL注入攻击",
    "struts2": "Web层攻击-struts2漏洞",
    "fuzzing": "Web层攻击-模糊测试",
    "xss": "Web层攻击-XSS跨站脚本攻击",
    "brute_force": "暴力破解",
}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def family_match(text, family: str, rules: dict[str, list[str]] | None = None) -> Column:
    """Boolean column: does ``text`` contain any literal of ``family``?

    Never NULL: NULL text gives false.
    """
    literals = (rules or FAMILIES)[family]
    t = _col(text)
    if not literals:
        return F.lit(False)
    cond = None
    for lit in literals:
        c = t.contains(lit)
        cond = c if cond is None else (cond | c)
    return F.coalesce(cond, F.lit(False))


def classify(text, order: list[str], rules: dict[str, list[str]] | None = None,
             default: str | None = NOTHING) -> Column:
    """Label each text with the first family of ``order`` that matches.

    ``default`` is returned when nothing matches (``'Nothing'``), or NULL when
    ``default`` is None.
    """
    expr = None
    for family in order:
        if not (rules or FAMILIES)[family]:
            continue
        cond = family_match(text, family, rules)
        expr = F.when(cond, F.lit(family)) if expr is None else expr.when(cond, F.lit(family))
    out = F.lit(default) if expr is None else expr.otherwise(F.lit(default))
    return out


def classify_flags(flags: dict[str, Column], order: list[str], default: str = NOTHING) -> Column:
    """Label from precomputed family flags (``family -> boolean column``).

    Used when one request needs labels in both precedences: each family is
    tested once and both orders read the flags.
    """
    expr = None
    for family in order:
        if family not in flags:
            continue
        c = flags[family]
        expr = F.when(c, F.lit(family)) if expr is None else expr.when(c, F.lit(family))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def stream_label(text, rules=None) -> Column:
    return classify(text, STREAM_ORDER, rules)


def batch_label(text, rules=None) -> Column:
    return classify(text, BATCH_ORDER, rules)


# ---- SQL text of the same rules -----------------------------------------

def _duck_literal(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _spark_literal(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def family_sql(expr: str, family: str, dialect: str = "spark",
               rules: dict[str, list[str]] | None = None) -> str:
    """SQL boolean text for :func:`family_match` (``dialect`` spark or duckdb)."""
    literals = (rules or FAMILIES)[family]
    if not literals:
        return "false"
    quote = _spark_literal if dialect == "spark" else _duck_literal
    fn = "contains" if dialect == "spark" else "contains"
    ors = " OR ".join(f"{fn}({expr}, {quote(lit)})" for lit in literals)
    return f"coalesce(({ors}), false)"


def classify_sql(expr: str, order: list[str], dialect: str = "spark",
                 rules: dict[str, list[str]] | None = None, default: str = NOTHING) -> str:
    """SQL CASE text for :func:`classify`."""
    whens = " ".join(f"WHEN {family_sql(expr, fam, dialect, rules)} THEN '{fam}'"
                     for fam in order if (rules or FAMILIES)[fam])
    return f"(CASE {whens} ELSE '{default}' END)"
