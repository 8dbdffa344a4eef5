"""DataFrame-to-DataFrame operators shared by the music and states models."""
