"""Reports on archetypes, rules, decklists and trends that go beyond the marts."""
