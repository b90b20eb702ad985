"""Brute-force, row-at-a-time models of the record parser and the rule filter.

They follow the written semantics directly (a small recursive-descent JSON
reader, a sequential rule table) and share no code with the Spark jobs, so the
tests can compare the two on whole tables.
"""

from __future__ import annotations

import json
import math

_WS = " \t\r\n"


class ParseError(Exception):
    pass


class _Reader:
    def __init__(self, text: str):
        self.s = text
        self.i = 0

    def ws(self):
        while self.i < len(self.s) and self.s[self.i] in _WS:
            self.i += 1

    def peek(self):
        self.ws()
        if self.i >= len(self.s):
            raise ParseError("end")
        return self.s[self.i]

    def expect(self, ch):
        if self.peek() != ch:
            raise ParseError(ch)
        self.i += 1

    def string(self):
        self.expect('"')
        out = []
        while True:
            if self.i >= len(self.s):
                raise ParseError("unterminated")
            c = self.s[self.i]
            self.i += 1
            if c == '"':
                return "".join(out)
            if c == "\\":
                e = self.s[self.i]
                self.i += 1
                if e == "u":
                    code = int(self.s[self.i:self.i + 4], 16)
                    self.i += 4
                    if 0xD800 <= code < 0xDC00 and self.s[self.i:self.i + 2] == "\\u":
                        low = int(self.s[self.i + 2:self.i + 6], 16)
                        self.i += 6
                        code = 0x10000 + ((code - 0xD800) << 10) + (low - 0xDC00)
                    out.append(chr(code))
                else:
                    out.append({"n": "\n", "t": "\t", "r": "\r", "b": "\b", "f": "\f"}.get(e, e))
            else:
                out.append(c)

    def name(self):
        if self.peek() == '"':
            return self.string()
        start = self.i
        while self.i < len(self.s) and (self.s[self.i].isalnum() or self.s[self.i] in "_$"):
            self.i += 1
        if start == self.i:
            raise ParseError("name")
        return self.s[start:self.i]

    def value(self):
        c = self.peek()
        if c == "{":
            self.i += 1
            members = []
            if self.peek() == "}":
                self.i += 1
                return ("obj", members)
            while True:
                k = self.name()
                self.expect(":")
                members.append((k, self.value()))
                if self.peek() == ",":
                    self.i += 1
                    continue
                self.expect("}")
                return ("obj", members)
        if c == "[":
            self.i += 1
            items = []
            if self.peek() == "]":
                self.i += 1
                return ("arr", items)
            while True:
                items.append(self.value())
                if self.peek() == ",":
                    self.i += 1
                    continue
                self.expect("]")
                return ("arr", items)
        if c == '"':
            return ("str", self.string())
        for lit, v in (("true", ("bool", "true")), ("false", ("bool", "false")), ("null", ("null", None))):
            if self.s.startswith(lit, self.i):
                self.i += len(lit)
                return v
        start = self.i
        while self.i < len(self.s) and self.s[self.i] in "+-0123456789.eE":
            self.i += 1
        tok = self.s[start:self.i]
        if not tok:
            raise ParseError("value")
        if any(ch in tok for ch in ".eE"):
            return ("float", float(tok))
        return ("int", str(int(tok)))


def java_double_text(x: float) -> str:
    """Java's Double.toString for values the test data holds (plain range)."""
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    r = repr(x)
    if "e" in r or "E" in r:
        raise ValueError(f"exponent form not modelled: {r}")
    return r if "." in r else r + ".0"


def _compact(v) -> str:
    kind, body = v
    if kind == "obj":
        return "{" + ",".join(json.dumps(k, ensure_ascii=False) + ":" + _compact(x) for k, x in body) + "}"
    if kind == "arr":
        return "[" + ",".join(_compact(x) for x in body) + "]"
    if kind == "str":
        return json.dumps(body, ensure_ascii=False)
    if kind == "float":
        return java_double_text(body)
    if kind == "null":
        return "null"
    return body


def value_text(v):
    kind, body = v
    if kind == "null":
        return None
    if kind == "str":
        return body
    if kind in ("obj", "arr"):
        return _compact(v)
    if kind == "float":
        return java_double_text(body)
    return body


def parse_record(text):
    """dict of field -> text (None for JSON null), or None when not one JSON object."""
    if text is None:
        return None
    r = _Reader(text)
    try:
        v = r.value()
        r.ws()
    except (ParseError, IndexError, ValueError):
        return None
    if v[0] != "obj" or r.i != len(r.s):
        return None
    out = {}
    for k, x in v[1]:
        out[k] = value_text(x)
    return out


def utf16(s: str) -> bytes:
    return s.encode("utf-16-be", "surrogatepass")


def render(attrs: dict) -> str:
    items = sorted(attrs.items(), key=lambda kv: utf16(kv[0]))
    return "{" + ", ".join(f"{k}={'null' if v is None else v}" for k, v in items) + "}"


def verdict(attrs: dict, parameter, operator, value) -> str:
    if parameter is None or parameter not in attrs:
        return "skip"
    fv = attrs[parameter]
    if fv is None:
        return "null_field"
    if operator in (2, 3) and value is None:
        return "null_rule_value"
    if operator == 0:
        ok = value is not None and fv == value
    elif operator == 1:
        ok = value is None or fv != value
    elif operator == 2:
        ok = utf16(fv) < utf16(value)
    elif operator == 3:
        ok = utf16(fv) > utf16(value)
    else:
        ok = False
    return "pass" if ok else "fail"


def judge(attrs, rules):
    """(reason, passed, verdicts) of one record against the rules in force for it."""
    if attrs is None:
        return "parse", False, []
    if attrs.get("source") is None:
        return "no_source", False, []
    verdicts = [(rid, verdict(attrs, p, o, v)) for rid, p, o, v in rules]
    codes = {c for _, c in verdicts}
    reason = "null_field" if "null_field" in codes else ("null_rule_value" if "null_rule_value" in codes else None)
    return reason, reason is None and "fail" not in codes, verdicts


def rule_versions(changes):
    """changes: iterable of dicts with id, type, source, parameter, operator, value, commit_ms, file,
    pos, row_idx (distinct).  Returns versions with valid_from / valid_to, replaying the log in order."""
    ordered = sorted(set(changes), key=lambda c: (c[6], c[7], c[8], c[9]))
    open_versions = {}
    last_change = {}
    versions = []
    for ch in ordered:
        rid, typ, source, parameter, operator, value, commit_ms = ch[:7]
        key = (source, rid)
        if key in last_change and last_change[key] is not None:
            last_change[key]["valid_to"] = commit_ms
        if typ in (0, 1):
            v = {"source": source, "id": rid, "parameter": parameter, "operator": operator, "value": value,
                 "valid_from": commit_ms, "valid_to": None}
            versions.append(v)
            last_change[key] = v
        else:
            last_change[key] = None
        open_versions[key] = last_change[key]
    return versions
