"""The trie of URL rules against a plain look at every rule."""

import random

from eventide.llm.url_rules import ALLOW, BLOCK, RuleTrie


def plain_match(rules, host, path):
    """The fitting rule with the longest host, then the longest path."""
    best = None
    for rule, verdict in rules.items():
        rule_host, _, rest = rule.partition("/")
        if (host == rule_host or host.endswith("." + rule_host)) and path.startswith("/" + rest):
            best = max(best or (-1, -1, "", ""), (len(rule_host), len(rest), rule, verdict))
    return best and best[2:]


def test_trie_equals_a_look_at_every_rule():
    rng = random.Random(5)

    def some(parts, most, joint):
        return joint.join(rng.choices(parts, k=rng.randint(1, most)))

    found = 0
    for _ in range(200):
        rules = {f"{some(['a', 'b', 'ab'], 3, '.')}/{some(['', 'x', 'xy', 'y'], 3, '/')}": rng.choice([ALLOW, BLOCK])
                 for _ in range(12)}
        trie = RuleTrie(rules.items())
        for _ in range(50):
            host = some(["a", "b", "ab", ""], 4, ".")
            path = rng.choice(["", "/" + some(["", "x", "xy", "y", "xyx"], 4, "/")])
            expected = plain_match(rules, host, path)
            assert trie.match(host, path) == expected, (rules, host, path)
            found += expected is not None
    assert 1000 < found < 9000
