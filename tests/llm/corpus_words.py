"""Made-up text for the corpus tests."""


def prose(seed: int, n: int) -> list[str]:
    """``n`` made-up words that no other seed has."""
    return [f"w{seed}x{i}{'aeiou'[i % 5]}" for i in range(n)]
