"""Structured Streaming queries: file intake, topic cleaning, rolling state and sinks.

Every query takes an explicit checkpoint folder, so a stopped query resumes
where it left off, and every sink writes a micro-batch under its batch id, so
a replayed micro-batch replaces itself instead of adding rows twice.
"""
