SELECT run_id, seq::INTEGER AS seq, ts, concurrency, kept, energy_step FROM st
