"""Live jobs on Structured Streaming: sources are feed folders read from the
earliest record, outputs are replay-safe, state is checkpointed."""
