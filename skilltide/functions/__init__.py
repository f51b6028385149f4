"""Column-level building blocks: text, dates, tagging rules and snapshot keys."""
