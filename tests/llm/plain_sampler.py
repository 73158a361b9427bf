"""A hierarchical Pitman-Yor model that seats one customer at a time, to compare with."""

import random
from collections import defaultdict


class Restaurant:
    """Tables of each dish; its parent is another restaurant or the chance of every dish."""

    def __init__(self, discount, parent, rng):
        self.discount, self.parent, self.rng = discount, parent, rng
        self.tables = defaultdict(list)
        self.customers = self.n_tables = 0

    def new_table(self, dish):
        above = self.parent.chance(dish) if isinstance(self.parent, Restaurant) else self.parent
        return (1 + self.discount * self.n_tables) * above

    def chance(self, dish):
        tables = self.tables.get(dish, [])
        return (sum(tables) - self.discount * len(tables) + self.new_table(dish)) / (1 + self.customers)

    def enter(self, dish):
        tables = self.tables[dish]
        odds = [n - self.discount for n in tables] + [self.new_table(dish)]
        at = self.rng.choices(range(len(odds)), odds)[0]
        self.customers += 1
        if at < len(tables):
            tables[at] += 1
            return
        tables.append(1)
        self.n_tables += 1
        if isinstance(self.parent, Restaurant):
            self.parent.enter(dish)

    def leave(self, dish):
        tables = self.tables[dish]
        at = self.rng.choices(range(len(tables)), tables)[0]
        tables[at] -= 1
        self.customers -= 1
        if not tables[at]:
            del tables[at]
            self.n_tables -= 1
            if isinstance(self.parent, Restaurant):
                self.parent.leave(dish)


def discount_of(counts):
    once, twice = (sum(n == k for n in counts) for k in (1, 2))
    return min(0.95, max(0.05, once / max(1, once + 2 * twice)))


def average_chances(counts, grid, contexts, burn_in, samples, seed):
    """Chance of each ``(word before, word)`` of ``grid``, averaged over sweeps, given the pairs' ``counts``."""
    rng, dishes = random.Random(seed), defaultdict(int)
    for prev, word in counts:
        dishes[prev % contexts, word] += 1
    lower, upper = discount_of(counts.values()), discount_of(dishes.values())
    root = Restaurant(upper, 1 / (len({w for _, w in counts}) + 1), rng)
    endings = {c: Restaurant(upper, root, rng) for c in range(contexts)}
    words = {p: Restaurant(lower, endings[p % contexts], rng) for p in {p for p, _ in grid}}
    everyone = [pair for pair, n in counts.items() for _ in range(n)]
    for prev, word in everyone:
        words[prev].enter(word)
    total = dict.fromkeys(grid, 0.0)
    for sweep in range(burn_in + samples):
        for prev, word in everyone:
            words[prev].leave(word)
            words[prev].enter(word)
        if sweep >= burn_in:
            for prev, word in grid:
                total[prev, word] += words[prev].chance(word) / samples
    return total
