"""Stateless and stateful DataFrame operators on keyed, time-ordered readings."""
