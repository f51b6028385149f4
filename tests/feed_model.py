"""A plain-Python statement of how feed bodies are split and typed, for comparison."""

from __future__ import annotations

import json

FIELDS = ["id", "position", "company", "description", "location", "tags", "date", "salary_min", "salary_max"]
STRING_FIELDS = {"id", "position", "company", "description", "location", "date"}


class Num(str):
    """A JSON number kept as the text it was written with."""

    is_int = False


class IntNum(Num):
    is_int = True


def _reject_constant(name):
    raise ValueError(name)


def parse(body):
    if body is None:
        return None
    try:
        return json.loads(body, parse_int=IntNum, parse_float=Num, parse_constant=_reject_constant)
    except ValueError:
        return None


def typed(field, value):
    if field in STRING_FIELDS:
        if isinstance(value, Num):
            return str(value)
        if isinstance(value, str):
            return value
        return None
    if field == "tags":
        if isinstance(value, list):
            return [v if isinstance(v, str) and not isinstance(v, Num) else None for v in value]
        return None
    if isinstance(value, Num) and value.is_int and -(2**63) <= int(value) < 2**63:
        return int(value)
    return None


def elements(responses):
    """(response, index, element) for every element of every array body."""
    for r in responses:
        v = parse(r["body"])
        if isinstance(v, list):
            for i, e in enumerate(v):
                yield r, i, e


def drop_notices(responses):
    out = []
    for r, i, e in elements(responses):
        if isinstance(e, dict) and "id" in e:
            out.append((r["response_id"], i, typed("id", e["id"]), e["id"] is None))
    return out


def schema_parse(responses):
    return [
        (r["response_id"], i, *[typed(f, e.get(f)) for f in FIELDS])
        for r, i, e in elements(responses)
        if isinstance(e, dict)
    ]


def quarantine(responses):
    out = []
    for r in responses:
        body = r["body"]
        v = parse(body)
        if r["status_code"] != 200:
            reason = "status"
        elif body is None or body.strip() == "":
            reason = "no_body"
        elif v is None and body.strip() != "null":
            reason = "malformed"
        elif not isinstance(v, list):
            reason = "not_array"
        elif not any(isinstance(e, dict) and "id" in e for e in v):
            reason = "no_postings"
        else:
            continue
        n = len(v) if reason == "no_postings" else None
        out.append((r["response_id"], reason, n))
    return out


def field_errors(responses):
    out = []
    for r, i, e in elements([x for x in responses if x["status_code"] == 200]):
        if not isinstance(e, dict):
            out.append((r["response_id"], i, None))
        elif "id" in e:
            for f in FIELDS:
                if f in e and e[f] is not None and typed(f, e[f]) is None:
                    out.append((r["response_id"], i, f))
    return out
