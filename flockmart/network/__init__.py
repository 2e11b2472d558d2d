"""Graph analysis of people linked by family relationships and shared tasks."""
