"""Column-level helpers. Every function takes and returns ``Column`` objects,
so they run inside whole-stage code generation and work on streams too."""
