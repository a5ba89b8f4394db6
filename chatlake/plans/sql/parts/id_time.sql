make_timestamp(${parts/id_ticks} // 10 - 12219292800000000)
