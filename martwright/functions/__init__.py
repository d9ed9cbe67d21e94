"""Column-level building blocks: cleaning rules, date windows and text helpers."""
