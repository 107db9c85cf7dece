"""Column expressions shared by the models: null-token clean-up, strict and
lenient timestamp parsing, epoch and ISO encodings, exact elapsed time and
the job status code lookup. All are built-in Spark expressions, so they stay
inside whole-stage code generation."""
