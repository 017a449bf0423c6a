"""Evaluate SPDX license expressions, such as ``MIT OR (GPL-2.0 WITH Classpath-exception-2.0 AND BSD-3-Clause)``."""

from __future__ import annotations

import re
from typing import NamedTuple

from spanmill.llm.license_catalog import (
    COPYLEFT,
    LINKING_EXCEPTIONS,
    WEAK_COPYLEFT,
    license_family,
    restriction,
)

_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN_PATTERN = re.compile(
    r"[ \t]*([()]|[A-Za-z0-9](?:[A-Za-z0-9.:-]*[A-Za-z0-9])?\+?)"
)


class LicenseExpression(NamedTuple):
    """A parsed expression's license families, restriction score and end offset."""

    labels: list[str]
    restriction: float
    end: int


def parse_expression(text: str, start: int) -> LicenseExpression | None:
    """Parse the expression at ``start``, consuming as much of the line as possible. Return None if it is malformed.

    ``OR`` offers a choice, so it takes the lower restriction score, while ``AND`` takes the higher. ``WITH`` adds an
    exception, and a linking exception downgrades copyleft to weak copyleft.
    """
    postfix, end = _to_postfix(text, start)
    if not postfix:
        return None
    stack: list[tuple[set[str], float]] = []
    for token in postfix:
        if token not in _PRECEDENCE:
            stack.append(({license_family(token)}, restriction(license_family(token))))
            continue
        (right_labels, right_score), (labels, left_score) = stack.pop(), stack.pop()
        if token == "with":
            is_downgraded = left_score == COPYLEFT and not right_labels.isdisjoint(
                LINKING_EXCEPTIONS
            )
            stack.append((labels, WEAK_COPYLEFT if is_downgraded else left_score))
        else:
            labels |= right_labels
            stack.append(
                (
                    labels,
                    (
                        min(left_score, right_score)
                        if token == "or"
                        else max(left_score, right_score)
                    ),
                )
            )
    labels, score = stack.pop()
    return LicenseExpression(sorted(labels), score, end)


def _to_postfix(text: str, position: int) -> tuple[list[str], int]:
    """Convert an expression to postfix with the shunting-yard algorithm, returning its tokens and end offset.

    The token list is empty if an operand or a closing parenthesis is missing.
    """
    output = []
    operator_stack = []
    depth = 0
    expects_operand = True
    while match := _TOKEN_PATTERN.match(text, position):
        token = match[1].lower()
        if expects_operand == (token == ")" or token in _PRECEDENCE) or (
            token == ")" and not depth
        ):
            break
        if token == "(":
            operator_stack.append(token)
        elif expects_operand:
            output.append(token)
        else:
            while (
                operator_stack
                and operator_stack[-1] != "("
                and _PRECEDENCE[operator_stack[-1]] >= _PRECEDENCE.get(token, 0)
            ):
                output.append(operator_stack.pop())
            if token == ")":
                operator_stack.pop()
            else:
                operator_stack.append(token)
        depth += (token == "(") - (token == ")")
        expects_operand = token == "(" or token in _PRECEDENCE
        position = match.end()
    return ([] if expects_operand or depth else output + operator_stack[::-1]), position
