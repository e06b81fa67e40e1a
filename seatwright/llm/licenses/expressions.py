"""Licence expressions such as ``MIT OR (GPL-2.0 WITH Classpath-exception-2.0 AND ISC)``."""

import re
from collections.abc import Callable

PRECEDENCE = {"or": 1, "and": 2, "with": 3}

_TOKEN = re.compile(r"[ \t]*([()]|[a-z0-9](?:[a-z0-9.:-]*[a-z0-9])?\+?)")


def to_postfix(text: str, start: int = 0) -> list[str] | None:
    """Parse the lowercase expression at ``start`` using the shunting-yard algorithm.

    Parsing stops at the first token that cannot continue the expression, such as prose or the end
    of a comment or line. Returns the tokens in postfix order, or None if the expression is
    incomplete or malformed.
    """
    output = []
    operator_stack = []
    depth = 0
    expects_operand = True
    while match := _TOKEN.match(text, start):
        token, start = match[1], match.end()
        if expects_operand == (token in PRECEDENCE or token == ")") or (
            token == ")" and not depth
        ):
            break
        if token == "(":
            operator_stack.append(token)
            depth += 1
        elif token == ")":
            while (operator := operator_stack.pop()) != "(":
                output.append(operator)
            depth -= 1
        elif token in PRECEDENCE:
            while (
                operator_stack
                and PRECEDENCE.get(operator_stack[-1], 0) >= PRECEDENCE[token]
            ):
                output.append(operator_stack.pop())
            operator_stack.append(token)
            expects_operand = True
        else:
            output.append(token)
            expects_operand = False
    output += reversed(operator_stack)
    return (
        None
        if expects_operand or depth or not _has_valid_exceptions(output)
        else output
    )


def _has_valid_exceptions(postfix: list[str]) -> bool:
    """Return whether both operands of every ``with`` are single identifiers."""
    with_positions = (i for i, token in enumerate(postfix) if token == "with")
    return all(PRECEDENCE.keys().isdisjoint(postfix[i - 2 : i]) for i in with_positions)


def license_names(postfix: list[str]) -> list[str]:
    """Return the licence identifiers in an expression, excluding exceptions."""
    pairs = zip(postfix, [*postfix[1:], None])
    return [
        token
        for token, next_token in pairs
        if token not in PRECEDENCE and next_token != "with"
    ]


def evaluate(
    postfix: list[str],
    of_license: Callable[[str], float],
    of_exception: Callable[[str], float],
) -> float:
    """Score an expression, taking the maximum for ``or`` and ``with`` and the minimum for ``and``."""
    stack = []
    for token, next_token in zip(postfix, [*postfix[1:], None]):
        if token in PRECEDENCE:
            stack.append((min if token == "and" else max)(stack.pop(), stack.pop()))
        else:
            stack.append((of_exception if next_token == "with" else of_license)(token))
    return stack.pop()
