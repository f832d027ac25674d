make_timestamp(epoch_us(ARG))::DATE
